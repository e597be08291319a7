"""Exact prefix filtering for large groups of documents that are similar but not near duplicates.

Shingles are ordered globally by ascending document frequency. If two sets meet the similarity
threshold, their first common shingle lies in the *prefix* of the larger set and in the even shorter
*core* prefix of the smaller one (Xiao, Wang, Lin and Yu, 2008). The prefixes of templated pages
hold page-specific shingles rather than boilerplate, so those pages never become candidate pairs.

The same shingles recur throughout such a group, so shingle sets stay packed in *blocks* of a few
hundred documents. Each shingle takes one row per block, however many documents contain it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    collect_list,
    create_map,
    explode,
    flatten,
    lit,
    struct,
)

from muster.llm import arrays
from muster.llm.corpus import find_hot_keys
from muster.llm.minhash import compute_shingle_sets
from muster.llm.sieve import find_records_with_shared_key
from muster.llm.tasks import map_batches
from muster.operators.skew import salted_join
from muster.storage.scratch import release_materialized, materialize

_BLOCK_SCHEMA = "block long, doc_ids array<long>, sizes array<long>, shingles binary"
_SHINGLE_COUNT_COLUMNS = {"shingle": "long", "block": "long", "holders": "int"}
_PREFIX_SCHEMA = "shingle long, block long, members array<long>, cores array<long>"


def prefix_buckets(texts: DataFrame, width: int, is_met: Callable) -> DataFrame:
    """Return materialized candidate buckets (``bucket``, ``doc_id``, ``is_core``) for ``texts``.

    Two texts match if ``is_met(intersection, union)`` holds for their ``width``-word shingle counts.
    There are no false negatives: every matching pair shares a bucket in which at least one of them
    is core. Shingles with the same lowest core document id map to one bucket, so a long shared
    passage does not create many buckets.
    """
    blocks = materialize(
        map_batches(texts, _BLOCK_SCHEMA, _pack_shingle_blocks, width), "shingle-blocks"
    )
    block_counts = materialize(
        find_records_with_shared_key(blocks, _SHINGLE_COUNT_COLUMNS, _count_shingles),
        "shingle-tallies",
    )
    global_counts = block_counts.groupBy("shingle").agg(F.sum("holders").alias("total"))
    cross_block_shingles = (
        salted_join(
            block_counts,
            global_counts,
            ["shingle"],
            hot=find_hot_keys(block_counts, "shingle"),
        )
        .groupBy("block")
        .agg(collect_list(struct("shingle", "total")).alias("found"))
        .selectExpr("block", "found.shingle AS widespread", "found.total AS totals")
    )
    prefixes = map_batches(
        blocks.join(cross_block_shingles, "block", "left"),
        _PREFIX_SCHEMA,
        _build_prefix_index,
        is_met,
    )
    prefixes = materialize(prefixes, "prefixes")
    release_materialized(blocks, block_counts)

    shingle_buckets = (
        prefixes.groupBy("shingle")
        .agg(F.min(array_min("cores")).alias("bucket"))
        .dropna()
    )
    member_ids, core_ids = (
        flatten(collect_list(name)) for name in ("members", "cores")
    )
    non_core_ids = array_except(member_ids, core_ids)
    ids_by_role = create_map(
        lit(True), array_distinct(core_ids), lit(False), non_core_ids
    )
    assignments = (
        salted_join(
            prefixes,
            shingle_buckets,
            ["shingle"],
            hot=find_hot_keys(prefixes, "shingle"),
        )
        .groupBy("bucket", "block")
        .agg(ids_by_role.alias("roles"))
        .select("bucket", explode("roles").alias("is_core", "doc_ids"))
        .select("bucket", explode("doc_ids").alias("doc_id"), "is_core")
    )
    buckets = materialize(assignments, "prefix-buckets")
    release_materialized(prefixes)
    return buckets


def _pack_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list]:
    for docs in arrays.iter_text_slices(batches):
        doc_ids = docs["doc_id"].to_numpy()
        shingle_sets = list(compute_shingle_sets(docs["text"], width))
        yield [
            [doc_ids.min()],
            [doc_ids],
            [[*map(len, shingle_sets)]],
            [np.concatenate(shingle_sets).tobytes()],
        ]


def _unpack_shingle_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for block in batch.to_pylist():
            yield block, np.frombuffer(block["shingles"], np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block, shingles in _unpack_shingle_blocks(batches):
        unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
        yield [
            unique_shingles,
            np.full(len(unique_shingles), block["block"]),
            doc_freqs,
        ]


def _build_prefix_index(
    batches: Iterator[pa.RecordBatch], is_met: Callable
) -> Iterator[list]:
    """Yield the documents with each shared shingle in their prefix and in their core, per block."""
    for block, shingles in _unpack_shingle_blocks(batches):
        unique_shingles, shingle_idx, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        if block["widespread"]:
            doc_freqs[np.searchsorted(unique_shingles, block["widespread"])] = block[
                "totals"
            ]
        offsets = arrays.sizes_to_offsets(block["sizes"])
        doc_idx = arrays.owners(offsets)
        shingle_idx = shingle_idx[
            np.lexsort((shingle_idx, doc_freqs[shingle_idx], doc_idx))
        ]
        # Upper bound on a set's overlap with another that contains none of its rarer shingles.
        max_overlap = offsets[doc_idx + 1] - np.arange(len(doc_idx))
        set_size = np.diff(offsets)[doc_idx]
        prefix_idx = np.flatnonzero(
            (doc_freqs[shingle_idx] > 1) & is_met(max_overlap, set_size)
        )
        prefix_idx = prefix_idx[np.argsort(shingle_idx[prefix_idx])]
        doc_ids = np.take(block["doc_ids"], doc_idx[prefix_idx])
        is_core = is_met(max_overlap, 2 * set_size - max_overlap)[prefix_idx]
        bounds = np.append(arrays.run_starts(shingle_idx[prefix_idx]), len(prefix_idx))
        yield [
            unique_shingles[shingle_idx[prefix_idx[bounds[:-1]]]],
            np.full(len(bounds) - 1, block["block"]),
            pa.ListArray.from_arrays(bounds, doc_ids),
            pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(is_core)[bounds], doc_ids[is_core]
            ),
        ]
