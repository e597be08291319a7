"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts alone
(Krell et al., 2021). The plan's size depends on the capacity, not on the corpus size.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from muster.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
    iter_text_slices,
)
from muster.llm.corpus import select_id_and_text, deduplicate_by_id, require
from muster.llm.tasks import map_batches
from muster.llm.tokens import ENCODING_BATCH_BYTES, load_encoder, broadcast_tokenizer
from muster.operators.skew import get_shuffle_partitions, salted_join
from muster.storage.scratch import materialize

_MAX_BROADCAST_SLOTS = 200_000


class Slots(NamedTuple):
    """A plan entry for ``pieces`` pieces of one length, with ranks starting at ``first_rank``.

    They fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_bytes: int = 4
) -> DataFrame:
    """Split documents with ``split_into_pieces``, then assign positions with ``place_pieces``."""
    return place_pieces(
        split_into_pieces(docs, tokenizer_path, capacity, end_id, id_bytes), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each document using ``tokenizer_path``, append ``end_id`` and split if needed.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids`` (little-endian
    unsigned integers of ``id_bytes`` bytes: 4, or 2 for up to 65,536 ids). Only a document longer
    than ``capacity`` is split, and only its first piece may be shorter. A null or empty text becomes
    one piece containing ``end_id``. Documents are keyed by id (see the package docstring), and other
    columns are ignored.
    """
    require(
        capacity > 0 and id_bytes in (2, 4),
        "capacity must be positive, and id_bytes 2 or 4",
    )
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    texts = select_id_and_text(deduplicate_by_id(docs))
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return map_batches(
        texts,
        schema,
        _encode_and_split,
        tokenizer_broadcast,
        capacity,
        end_id,
        id_bytes,
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and have no gaps. Their count equals that of best-fit
    decreasing over the whole corpus. Pieces of equal length are placed by their ids, so
    task retries are deterministic. Other columns are preserved.
    """
    row_struct = struct("*").alias("row")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select("length", row_struct), "pieces"
    )
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    lengths_valid = all(
        length is not None and 0 < length <= capacity for length in histogram
    )
    require(lengths_valid, f"every piece must have 1 to {capacity} tokens")

    plan = plan_best_fit(histogram, capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    slots = rows.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slots._fields)
    )
    ranked = _rank_within_length(rows)
    if len(plan) <= _MAX_BROADCAST_SLOTS:
        joined = ranked.join(broadcast(slots), "length")
    else:
        joined = salted_join(ranked, slots, ["length"])
    return joined.filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Compute a best-fit decreasing plan for ``histogram[length]`` pieces of each length.

    The best-fitting sequence for a piece remains the best fit until no more pieces of that length
    fit, so whole runs of sequences with equal free space are filled in one step.
    """
    runs_by_free_space: dict[int, list[range]] = defaultdict(list)
    plan, num_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, free_space = 0, length
        while remaining := histogram[length] - rank:
            while free_space < capacity and not runs_by_free_space.get(free_space):
                free_space += 1
            per_sequence = free_space // length
            if free_space < capacity:
                run = runs_by_free_space[free_space].pop()
            else:
                run = range(
                    num_sequences,
                    num_sequences + (remaining + per_sequence - 1) // per_sequence,
                )
                num_sequences = run.stop
            num_placed = min(remaining, len(run) * per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    num_placed,
                    run.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_placed

            num_filled, remainder = divmod(num_placed, per_sequence)
            num_used = num_filled + (remainder > 0)
            subruns = (
                (run[:num_filled], per_sequence),
                (run[num_filled:num_used], remainder),
                (run[num_used:], 0),
            )
            for subrun, pieces_added in subruns:
                if subrun:
                    runs_by_free_space[free_space - pieces_added * length].append(
                        subrun
                    )
    return plan


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting each length so it can be ranked in parallel."""
    num_salts = 8 * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        "hand", pmod(xxhash64("row.doc_id", "row.piece"), lit(num_salts))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("hand"))
    salt_counts = salted.groupBy("length", "hand").count()
    rank_offsets = salt_counts.select(
        "length", "hand", (running_total - col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "hand").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(salt_window) - 1
    return salted.join(rank_offsets, ["length", "hand"]).select(
        "row", "length", rank.alias("rank")
    )


def _encode_and_split(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    capacity: int,
    end_id: int,
    id_bytes: int,
) -> Iterator[list]:
    encoder = load_encoder(shared.value)
    for docs in iter_text_slices(batches, ENCODING_BATCH_BYTES):
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        require(int(ids.max()) < 256**id_bytes, f"the ids do not fit {id_bytes} bytes")
        counts = (sizes + capacity - 1) // capacity
        doc = owners(sizes_to_offsets(counts))
        piece = concat_ranges(np.zeros_like(counts), counts)
        stop = sizes[doc] - (counts[doc] - 1 - piece) * capacity
        length = np.minimum(stop, capacity)
        token_ids = to_binary_array(
            ids.astype(f"<u{id_bytes}"), sizes_to_offsets(length)
        )
        yield [docs["doc_id"].take(doc), piece, stop - length, length, token_ids]
