"""Exact token counts for documents of any size, computed by aligning overlapping chunks.

A long document is split into overlapping chunks that are encoded in parallel. Adjacent chunks are
merged at a shared restart point: a position in their overlap where both encoders reset their
state. This is exact by induction: the left chunk matches the full text's encoding up to that
point, and from there the right chunk reads the same characters from the same state. If two chunks
share no restart point, e.g. inside a very long word, the document is retried with larger overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count_if,
    isnull,
    lead,
    map_keys,
    octet_length,
    try_element_at,
    when,
)

from muster.llm.arrays import iter_text_slices
from muster.llm.corpus import select_id_and_text, deduplicate_by_id, require
from muster.llm.tasks import map_batches, map_texts
from muster.llm.tokens import ENCODING_BATCH_BYTES, load_encoder, broadcast_tokenizer
from muster.operators.skew import get_shuffle_partitions
from muster.storage.scratch import materialize, get_observed_metrics

_CHUNK_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = "doc_id long, n_bytes long, start long, text string"
_ENCODED_CHUNK_SCHEMA = "doc_id long, n_bytes long, start long, n long, head map<int, int>, tail map<int, int>"


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 16_384, overlap_chars: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file or a SentencePiece model. Regardless of
    chunk size, the count matches the library's for the full text without added tokens. Null and
    empty texts count as 0. Documents are keyed by id (see the package docstring), and other
    columns are ignored.
    """
    require(
        0 < overlap_chars <= chunk_chars, "overlap_chars must be from 1 to chunk_chars"
    )
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    texts = select_id_and_text(deduplicate_by_id(docs))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))

    def count_unchunked(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(load_encoder(tokenizer_broadcast.value).encode(text_batch)[1])
        )

    is_single_chunk = col("n_bytes") <= chunk_chars + overlap_chars
    n_tokens = map_texts(
        count_unchunked, "long", col("text"), max_bytes=ENCODING_BATCH_BYTES
    )
    counts = texts.filter(is_single_chunk).select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )

    pending = long_texts = texts.filter(~is_single_chunk)
    while True:
        chunks = _encode_chunks(
            pending, tokenizer_broadcast, chunk_chars, overlap_chars
        )
        merged = materialize(
            _merge_chunk_counts(chunks), "counts", failed=count_if(isnull("n_tokens"))
        )
        counts = counts.unionByName(merged.filter("n_tokens IS NOT NULL"))
        if not get_observed_metrics(merged)["failed"]:
            return counts
        pending = long_texts.join(
            merged.filter("n_tokens IS NULL"), "doc_id", "left_semi"
        )
        overlap_chars *= _CHUNK_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _encode_chunks(
    texts: DataFrame, tokenizer: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Count each chunk's tokens, in total (``n``) and before each restart point in its overlaps."""
    chunks = map_batches(texts, _CHUNK_SCHEMA, _split_into_chunks, stride, overlap)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_id", "start"
    )
    return map_batches(
        repartitioned, _ENCODED_CHUNK_SCHEMA, _encode, tokenizer, stride, overlap
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` per document, or null if any adjacent chunks cannot be aligned."""
    next_head = lead("head").over(Window.partitionBy("doc_id").orderBy("start"))
    chunk_pairs = chunks.withColumn("following", next_head)
    merge_point = array_min(array_intersect(map_keys("tail"), map_keys("following")))
    token_delta = try_element_at("tail", merge_point) - try_element_at(
        "following", merge_point
    )
    contribution = when(isnull("following"), col("n")).otherwise(token_delta)
    total = when(F.count(contribution) == F.count("*"), F.sum(contribution))
    return chunk_pairs.groupBy("doc_id", "n_bytes").agg(total.alias("n_tokens"))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[zip]:
    chunks = (
        (
            doc["doc_id"],
            doc["n_bytes"],
            start,
            doc["text"][start : start + stride + overlap],
        )
        for docs in iter_text_slices(batches)
        for doc in docs.to_pylist()
        for start in range(0, max(len(doc["text"]) - overlap, 1), stride)
    )
    for chunk_batch in batched(chunks, max((1 << 20) // stride, 1)):
        yield zip(*chunk_batch)


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, stride: int, overlap: int
) -> Iterator[list]:
    encoder = load_encoder(tokenizer.value)
    for chunks in iter_text_slices(batches):
        counts, heads, tails = [], [], []
        for text in chunks["text"].to_pylist():
            count, positions, token_offsets = encoder.restarts(text)
            counts.append(count)
            for restart_maps, start in ((heads, 0), (tails, stride)):
                in_overlap = (positions >= start) & (positions < start + overlap)
                restart_maps.append(
                    dict(
                        zip(
                            (positions[in_overlap] - start).tolist(),
                            token_offsets[in_overlap].tolist(),
                        )
                    )
                )
        yield [
            chunks["doc_id"],
            chunks["n_bytes"],
            chunks["start"],
            counts,
            heads,
            tails,
        ]
