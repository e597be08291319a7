"""Cosine nearest-neighbour search with one vantage-point tree per shard (Yianilos, 1993).

For unit vectors, higher cosine similarity means smaller chord distance, which satisfies the
triangle inequality. Every row is indexed in one shard. Query blocks are replicated to every shard,
and the per-shard top-k results are merged. A task holds one tree and one block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from muster.llm.arrays import iter_text_slices
from muster.llm.corpus import require
from muster.llm.tasks import map_batches, map_groups
from muster.storage.scratch import materialize

_TREE_SCHEMA = (
    "shard int, width int, ids binary, vectors binary, vantages binary, radii binary"
)
_MIN_SHARDS = 8
_QUERIES_PER_BLOCK = 1024
# Floating-point tolerances for a cosine and for a chord distance derived from it.
_COSINE_SLACK, _CHORD_SLACK = 1e-12, 1e-6


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index, with one row in ``trees`` per shard and vector dimension."""

    trees: DataFrame
    shards: int


def build_index(
    vectors: DataFrame, shard_rows: int = 32_768, leaf_rows: int = 64
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding``, with up to about ``shard_rows`` rows per tree.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored. An empty table produces an index that returns no results.
    """
    require(
        shard_rows > 0 and leaf_rows > 1,
        "shard_rows must be positive, leaf_rows above 1",
    )
    num_shards = max(math.ceil(vectors.count() / shard_rows), _MIN_SHARDS)
    trees = map_groups(
        _assign_shards(vectors, num_shards),
        ["shard", "width"],
        _TREE_SCHEMA,
        _build_vp_tree,
        leaf_rows,
    )
    return VectorIndex(materialize(trees, "trees"), num_shards)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, relaxation: float = 1.0
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A branch is pruned unless it could hold a row ``relaxation`` times nearer than the current k-th
    best. At 1 the search is exact; higher values trade recall for speed. Scores are always exact
    cosines in double precision, and ties go to the smaller id. Queries are filtered and deduplicated
    as in ``build_index``. A query never matches its own id or vectors of a different dimension.
    """
    require(k > 0 and relaxation >= 1, "k must be positive and relaxation at least 1")
    num_blocks = max(math.ceil(queries.count() / _QUERIES_PER_BLOCK), 1)
    query_blocks = map_groups(
        _assign_shards(queries, num_blocks),
        ["shard", "width"],
        _TREE_SCHEMA,
        _pack_queries,
    )
    replicated = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(index.shards - 1)))
    )
    colocated = index.trees.unionByName(replicated).repartitionById(
        index.shards, "shard"
    )
    trees_first = colocated.sortWithinPartitions("shard", "width", isnull("radii"))
    schema = "query_id long, vec_id long, score double"
    candidates = map_batches(trees_first, schema, _search_shards, k, relaxation)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if none are expected."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    recall = ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    return recall.fillna(1.0).first()[0]


def _assign_shards(vectors: DataFrame, num_shards: int) -> DataFrame:
    """Keep one valid vector per id, adding its ``width`` and a hashed ``shard`` below ``num_shards``."""
    rows = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>)"
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    deduplicated = (
        rows.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    shard = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    return deduplicated.withColumns({"shard": shard, "width": size("embedding")})


class _Points:
    """Vectors with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors.reshape(len(ids), -1)
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]

    @classmethod
    def of_group(cls, group: pa.Table) -> _Points:
        group = group.sort_by("vec_id")
        vectors = (
            group["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        # Scaling by a power of two preserves cosines exactly and avoids over- or underflow in squares.
        exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        return cls(group["vec_id"].to_numpy(), np.ldexp(vectors, -exponents))


def _compute_chord_distances(unit_vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors * other).sum(axis=1), 0))


def _pack_queries(group: pa.Table) -> list:
    points = _Points.of_group(group)
    packed = [[points.ids.tobytes()], [points.vectors.tobytes()], [None], [None]]
    return [group["shard"][:1], group["width"][:1], *packed]


def _build_vp_tree(group: pa.Table, leaf_rows: int) -> list:
    """Build a complete binary tree: node ``n`` has near child ``2n + 1`` and far child ``2n + 2``."""
    points = _Points.of_group(group)
    num_inner_nodes = 2 ** max(math.ceil(math.log2(len(group) / leaf_rows)), 0) - 1
    order = np.arange(len(group))
    spans = [(0, len(group))]
    vantages = np.empty((num_inner_nodes, points.units.shape[1]))
    radii = np.empty((num_inner_nodes, 2))
    for node in range(num_inner_nodes):
        start, stop = spans[node]
        members = order[start:stop]
        half = (stop - start) // 2
        # Pick the member farthest from the parent's vantage point, since boundary points split best.
        vantages[node] = points.units[members[-1]]
        distances = _compute_chord_distances(points.units[members], vantages[node])
        nearest_first = np.argsort(distances, kind="stable")
        radii[node] = distances[nearest_first[half - 1 : half + 1]]
        order[start:stop] = members[nearest_first]
        spans += [(start, start + half), (start + half, stop)]
    tree_arrays = (points.ids[order], points.vectors[order], vantages, radii)
    return [
        group["shard"][:1],
        group["width"][:1],
        *([array.tobytes()] for array in tree_arrays),
    ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, relaxation: float
) -> Iterator[list]:
    tree_key = None
    for batch in iter_text_slices(batches, column="vectors"):
        for row in batch.to_pylist():
            points = _Points(
                np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"])
            )
            if row["radii"] is not None:
                tree_key = (row["shard"], row["width"])
                indexed = points
                vantages = np.frombuffer(row["vantages"]).reshape(-1, row["width"])
                radii = np.frombuffer(row["radii"]).reshape(-1, 2)
            elif tree_key == (row["shard"], row["width"]):
                yield _TreeSearch(indexed, vantages, radii, points, k).run(relaxation)


class _TreeSearch:
    """Searches one tree for a block of queries, tracking each query's current top k."""

    def __init__(
        self,
        rows: _Points,
        vantages: np.ndarray,
        radii: np.ndarray,
        queries: _Points,
        k: int,
    ):
        self.rows = rows
        self.vantages = vantages
        self.radii = radii
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def run(self, relaxation: float) -> list:
        """Scan each query's own leaf for an initial bound, then every leaf that cannot be pruned."""
        all_queries = np.arange(len(self.ids))
        num_inner_nodes = len(self.radii)
        spans = [(0, len(self.rows.ids))]
        for start, stop in (spans[node] for node in range(num_inner_nodes)):
            spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        query_nodes = np.zeros_like(all_queries)
        while query_nodes[0] < num_inner_nodes:
            is_outside = (
                _compute_chord_distances(self.queries.units, self.vantages[query_nodes])
                > self.radii[query_nodes, 0]
            )
            query_nodes = 2 * query_nodes + 1 + is_outside
        for leaf in np.unique(query_nodes):
            self._scan(all_queries[query_nodes == leaf], *spans[leaf])

        stack = [(0, all_queries, np.zeros(len(all_queries)))]
        while stack:
            node, active, lower_bounds = stack.pop()
            search_radius = np.sqrt(np.maximum(2 - 2 * self.scores[active, -1], 0))
            in_radius = (lower_bounds - _CHORD_SLACK) * relaxation <= search_radius
            active = active[in_radius]
            lower_bounds = lower_bounds[in_radius]
            if node >= num_inner_nodes:
                self._scan(active[query_nodes[active] != node], *spans[node])
            elif len(active):
                distances = _compute_chord_distances(
                    self.queries.units[active], self.vantages[node]
                )
                inner_radius, outer_radius = self.radii[node]
                stack.append(
                    (
                        2 * node + 2,
                        active,
                        np.maximum(lower_bounds, outer_radius - distances),
                    )
                )
                stack.append(
                    (
                        2 * node + 1,
                        active,
                        np.maximum(lower_bounds, distances - inner_radius),
                    )
                )
        query, rank = np.nonzero(np.isfinite(self.scores))
        return [
            self.queries.ids[query],
            self.ids[query, rank],
            self.scores[query, rank],
        ]

    def _scan(self, active: np.ndarray, start: int, stop: int) -> None:
        """Merge a leaf's rows into the top-k results of the ``active`` queries."""
        approx_scores = self.queries.units[active] @ self.rows.units[start:stop].T
        ids_differ = self.queries.ids[active, None] != self.rows.ids[start:stop]
        query, row = np.nonzero(
            ids_differ & (approx_scores >= self.scores[active, -1:] - _COSINE_SLACK)
        )
        if not len(query):
            return
        query = active[query]
        row = row + start
        k = self.ids.shape[1]
        # Matrix product rounding depends on position. Rescore each pair so equal vectors tie exactly.
        dot_products = (self.queries.vectors[query] * self.rows.vectors[row]).sum(
            axis=1
        )
        exact_scores = dot_products / (self.queries.norms[query] * self.rows.norms[row])
        to_update = np.unique(query)
        query_indices = np.concatenate((np.repeat(to_update, k), query))
        scores = np.concatenate((self.scores[to_update].ravel(), exact_scores))
        ids = np.concatenate((self.ids[to_update].ravel(), self.rows.ids[row]))
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], to_update)[:, None] + np.arange(k)
        ]
        self.scores[to_update], self.ids[to_update] = scores[top_k], ids[top_k]
