"""Exact BM25 search that groups documents by the query terms they contain.

The index is split into *segments* of bounded size, and the queries into *blocks*. Each task handles
one block and one segment. For each query it builds a *bitmask* of matching terms per document, so
documents with equal masks share a score upper bound. Masks are evaluated in descending order of
that bound until none of the rest can reach the top k. A term that occurs in every document thus
takes one row per segment, and query-document pairs are never expanded into rows.

All arithmetic except the logarithm uses 64-bit integers, so scores are the same on any cluster.
With ``N`` documents that have terms and ``L`` terms in total, a term in ``df`` documents has
weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms with term frequency
``tf`` scores ``w * (10**9 tf div (1000 tf + k1 m))``, where ``m = 100 - b + (b n N div L)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm import arrays
from muster.llm.corpus import (
    find_hot_keys,
    select_id_and_text,
    deduplicate_by_id,
    require,
)
from muster.llm.tasks import map_batches, short_lived_shuffles
from muster.operators.skew import get_shuffle_partitions, salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

_TERM_BYTES = arrays.byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)
SEGMENT_BYTES = 8 << 20
# A document's index within its segment must fit in 16 bits.
_MAX_SEGMENT_DOCUMENTS = 1 << 14
# Sentinel for the row storing a segment's document ids and lengths. Real terms are never empty.
DOC_LIST_TERM = ""
POSTINGS_SCHEMA = (
    "term string, segment long, df int, docs binary, counts binary, length long"
)
_HITS_SCHEMA = "item_id long, doc_id long, score long"
_MASK_BITS = 64
_BYTE_TO_BITS = np.arange(256) >> np.arange(8)[:, None] & 1


@dataclass(frozen=True)
class Bm25:
    """BM25 term frequency saturation (``k1``, in tenths) and length normalisation (``b``, in percent)."""

    k1: int = 12
    b: int = 75

    def __post_init__(self) -> None:
        require(
            self.k1 >= 0 and 0 <= self.b <= 100,
            "k1 must be at least 0, and b from 0 to 100",
        )


def build_term_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build a materialized full-text inverted index with one row per term and segment.

    The index can be saved anywhere and reused. A term is a maximal run of characters other than
    ASCII controls, spaces and punctuation, with A-Z lower-cased. Null and empty texts have no
    terms and are ignored. A segment holds about ``segment_bytes`` of text, or one longer text.
    Documents are deduplicated by id (see the package docstring), and other columns are ignored.
    """
    require(segment_bytes > 0, "segment_bytes must be positive")
    texts = select_id_and_text(deduplicate_by_id(docs))
    return materialize(
        map_batches(texts, POSTINGS_SCHEMA, _index_batches, segment_bytes), "postings"
    )


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    block_terms: int = 50_000,
) -> DataFrame:
    """Return the top ``k`` documents for each query in ``items`` (``item_id``, ``text``).

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Terms are weighted by
    their frequency in the query. Only positive scores are returned, so a query may get fewer than
    ``k`` rows, and a null or empty one gets none. Ties are broken by ascending ``doc_id``. Queries
    are deduplicated by id like documents, and processed in blocks of about ``block_terms`` terms.
    The result is empty if there are no documents or no queries.
    """
    require(k > 0 and block_terms > 0, "k and block_terms must be positive")
    spark = index.sparkSession
    with short_lived_shuffles(spark):
        queries = select_id_and_text(
            deduplicate_by_id(items.selectExpr("item_id AS doc_id", "text"))
        )
        query_terms = map_batches(
            queries, "item_id long, term string, repeats long", _extract_query_terms
        )
        query_terms = materialize(query_terms, "query-terms")
        postings = index.join(
            query_terms.select("term").distinct(), "term", "left_semi"
        )
        postings = materialize(
            postings,
            "asked-postings",
            documents=zeroifnull(F.sum(when(col("term") == DOC_LIST_TERM, col("df")))),
            length=zeroifnull(F.sum("length")),
        )
        corpus_stats = get_observed_metrics(postings)
        num_blocks = 1 + get_observed_metrics(query_terms)["rows"] // block_terms
        query_weights = _compute_query_weights(
            query_terms, postings, corpus_stats["documents"], num_blocks
        )
        task_inputs = (
            salted_join(
                postings, query_weights, ["term"], hot=find_hot_keys(postings, "term")
            )
            .withColumn("task", xxhash64("block", "segment"))
            .select("task", "term", "docs", "counts", "items", "weights")
            .repartition(get_shuffle_partitions(spark), "task")
            .sortWithinPartitions("task", "term")
        )
        segment_hits = map_batches(
            task_inputs, _HITS_SCHEMA, _search_segments, k, bm25, corpus_stats
        )
        # Spark applies the rank limit in every task before the shuffle.
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        )
        ranked = segment_hits.select("item_id", rank.alias("rank"), "doc_id", "score")
        results = materialize(ranked.filter(col("rank") <= k), "search-results")
    release_materialized(query_terms, postings, query_weights)
    return results


def _compute_query_weights(
    query_terms: DataFrame, postings: DataFrame, num_docs: int, num_blocks: int
) -> DataFrame:
    """Return the query ids (``items``) and term ``weights`` for each ``block`` and ``term``."""
    idf = floor(1000 * ln(lit(2.0 * num_docs + 2) / (2 * F.sum("df") + 1)))
    term_weights = postings.groupBy("term").agg(idf.alias("weight"))
    filtered_weights = term_weights.filter(
        (col("weight") > 0) | (col("term") == DOC_LIST_TERM)
    )
    queries_by_term = query_terms.groupBy(
        pmod(xxhash64("item_id"), num_blocks).alias("block"), "term"
    ).agg(collect_list(struct("item_id", "repeats")).alias("askers"))
    weights_expr = "transform(askers, asker -> asker.repeats * weight) AS weights"
    query_weights = queries_by_term.join(filtered_weights, "term").withColumn(
        "items", col("askers.item_id")
    )
    return materialize(
        query_weights.selectExpr("block", "term", "items", weights_expr), "wishes"
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and arrays of term index, text index and count, sorted by those indices."""
    words = arrays.WordSpans.of(pc.ascii_lower(texts), _TERM_BYTES)
    token_bytes = words.data[arrays.is_in_class(words.data, _TERM_BYTES)]
    tokens = arrays.to_binary_array(
        token_bytes, arrays.sizes_to_offsets(words.ends - words.starts)
    )
    encoded = tokens.dictionary_encode()
    term_counts = arrays.count_features(
        encoded.indices.to_numpy(), arrays.owners(words.offsets), 16
    )
    return encoded.dictionary.cast(pa.string()), *term_counts


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in arrays.iter_text_slices(batches):
        terms, term_idx, query_idx, counts = _count_terms(batch["text"])
        yield [batch["doc_id"].take(query_idx), terms.take(term_idx), counts]
        yield [batch["doc_id"], [DOC_LIST_TERM] * len(batch), [0] * len(batch)]


def _index_batches(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list]:
    for docs in _iter_segments(batches, segment_bytes):
        yield from build_segment_rows(
            docs["doc_id"].to_numpy(), *_count_terms(docs["text"])
        )


def build_segment_rows(
    ids: np.ndarray,
    terms: pa.Array,
    term_idx: np.ndarray,
    doc_idx: np.ndarray,
    counts: np.ndarray,
) -> Iterator[list]:
    """Yield a segment's document list and postings from ``counts`` sorted by term and document."""
    offsets = arrays.sizes_to_offsets(np.bincount(term_idx))
    doc_lengths = np.bincount(doc_idx, counts, len(ids)).astype(np.uint32)
    # Use the lowest document id as the segment id so that it is stable across task retries.
    segment_id = ids.min()
    num_docs = np.count_nonzero(doc_lengths)
    total_length = counts.sum(dtype=np.int64)
    yield [
        [DOC_LIST_TERM],
        [segment_id],
        [num_docs],
        [ids.tobytes()],
        [doc_lengths.tobytes()],
        [total_length],
    ]
    yield [
        terms,
        np.full(len(terms), segment_id),
        np.diff(offsets),
        arrays.to_binary_array(doc_idx.astype(np.uint16), offsets),
        arrays.to_binary_array(counts.astype(np.uint32), offsets),
        pa.nulls(len(terms), pa.int64()),
    ]


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    buffer, num_bytes, num_docs = [], 0, 0
    for batch in arrays.iter_text_slices(
        batches, min(segment_bytes, arrays.SLICE_BYTES)
    ):
        if buffer and (
            num_bytes >= segment_bytes or num_docs + len(batch) > _MAX_SEGMENT_DOCUMENTS
        ):
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes, num_docs = [], 0, 0
        buffer.append(batch)
        num_bytes = num_bytes + batch["text"].nbytes
        num_docs = num_docs + len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_segments(
    batches: Iterator[pa.RecordBatch], k: int, bm25: Bm25, corpus: dict[str, int]
) -> Iterator[list]:
    for rows in arrays.rebatch_by_key(batches, "task"):
        for start, stop in pairwise(
            [*arrays.run_starts(rows["task"].to_numpy()), len(rows)]
        ):
            doc_list, postings = rows[start : start + 1], rows[start + 1 : stop]
            if not len(postings):
                continue
            segment = Segment.of(
                doc_list, postings, bm25, corpus["documents"], corpus["length"]
            )
            item_ids, weights = (
                postings[name].combine_chunks() for name in ("items", "weights")
            )
            terms = np.repeat(np.arange(len(item_ids)), item_ids.value_lengths())
            item_ids, weights = (
                item_ids.flatten().to_numpy(),
                weights.flatten().to_numpy(),
            )
            order = np.argsort(item_ids, kind="stable")
            query_starts = arrays.run_starts(item_ids[order])
            indices_by_query = np.split(order, query_starts[1:])
            ids, scores = zip(
                *(segment.best(terms[idx], weights[idx], k) for idx in indices_by_query)
            )
            hit_item_ids = np.repeat(item_ids[order[query_starts]], [*map(len, ids)])
            yield [hit_item_ids, np.concatenate(ids), np.concatenate(scores)]


class Segment:
    """An in-memory index segment: a posting list per term, with each posting's unweighted score."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        doc_idx: np.ndarray,
        tf_scores: np.ndarray,
    ):
        self._ids = ids
        self._offsets = offsets
        self._docs = doc_idx
        self._gains = tf_scores
        self._keys = arrays.owners(offsets) << 16 | doc_idx
        self._ceilings = np.maximum.reduceat(tf_scores, offsets[:-1])

    @classmethod
    def of(
        cls,
        doc_list: pa.Table,
        postings: pa.Table,
        bm25: Bm25,
        num_docs: int,
        total_length: int,
    ) -> Segment:
        ids = arrays.flat_bytes(doc_list["docs"])[0].view(np.int64)
        doc_lengths = arrays.flat_bytes(doc_list["counts"])[0].view(np.uint32)
        # The product can overflow 64 bits in a large corpus, although the quotient cannot.
        norms = np.array(
            [bm25.b * n * num_docs // total_length for n in doc_lengths.tolist()]
        )
        packed, offsets = arrays.flat_bytes(postings["docs"])
        doc_idx = packed.view(np.uint16).astype(np.intp)
        tf = arrays.flat_bytes(postings["counts"])[0].view(np.uint32).astype(np.int64)
        tf_scores = (
            10**9 * tf // (1000 * tf + bm25.k1 * (100 - bm25.b + norms[doc_idx]))
        )
        return cls(ids, offsets // 2, doc_idx, tf_scores)

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents for one query."""
        masks = self._masks(terms)
        mask_order = np.lexsort(masks.T)
        sorted_masks = masks[mask_order]
        group_starts = np.flatnonzero(
            np.append(True, (sorted_masks[1:] != sorted_masks[:-1]).any(axis=1))
        )
        group_sizes = np.diff(group_starts, append=len(masks))
        upper_bounds = _sum_by_mask(
            sorted_masks[group_starts], weights * self._ceilings[terms]
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = self._ids[:0]
        scores = np.zeros(0, np.int64)
        batch_size = 4 * k
        while len(pending):
            groups = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            doc_idx = mask_order[
                arrays.concat_ranges(group_starts[groups], group_sizes[groups])
            ]
            ids = np.append(ids, self._ids[doc_idx])
            scores = np.append(
                scores, self.scores(doc_idx, masks[doc_idx], terms, weights)
            )
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                # Keep masks that can only tie the k-th score, since a lower id wins the tie.
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids[scores > 0], scores[scores > 0]

    def _masks(self, terms: Sequence[int]) -> np.ndarray:
        """Return one bitmask per document, with bit ``n`` set if it contains query term ``n``."""
        masks = np.zeros((len(self._ids), -(-len(terms) // _MASK_BITS)), np.uint64)
        for term_pos, term in enumerate(terms):
            word, bit = divmod(term_pos, _MASK_BITS)
            matching_docs = self._docs[self._offsets[term] : self._offsets[term + 1]]
            masks[:, word][matching_docs] |= np.uint64(1 << bit)
        return masks

    def scores(
        self,
        doc_idx: np.ndarray,
        masks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score documents using only the terms set in their ``masks``, which must be nonzero."""
        row_idx, term_pos = np.nonzero(
            np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
        )
        tf_scores = self._gains[
            np.searchsorted(self._keys, terms[term_pos] << 16 | doc_idx[row_idx])
        ]
        return np.add.reduceat(
            weights[term_pos] * tf_scores, arrays.run_starts(row_idx)
        )


def _sum_by_mask(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the ``values`` selected by each mask's set bits, using one lookup table per byte."""
    lookup_tables = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8) @ _BYTE_TO_BITS
    return sum(
        table[column] for table, column in zip(lookup_tables, masks.view(np.uint8).T)
    )
