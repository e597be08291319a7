"""Sparse centroids and per-group spherical k-means using partial aggregation.

In each iteration, tasks sum their vectors by nearest centroid within each group and shuffle only
the partial sums. No task holds all of a group's vectors, regardless of their size or number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from muster.llm import arrays
from muster.llm.tasks import map_batches

# Sparse vectors in COO format (rows, features, weights), sorted by row.
SparseVectors = tuple[np.ndarray, np.ndarray, np.ndarray]
# Storage format of one vector: packed 32-bit feature indices and 32-bit weights.
PACKED_VECTOR_SCHEMA = "features binary, weights binary"

_CLUSTER_SCHEMA = f"label string, cluster int, members long, {PACKED_VECTOR_SCHEMA}"
_POSTINGS_PER_BATCH = 1 << 16
_COSINES_PER_BATCH = 1 << 20


class Centroid(NamedTuple):
    """A cluster's mean direction as a sparse unit vector, with its member count."""

    features: np.ndarray
    weights: np.ndarray
    members: int

    @classmethod
    def of_sum(
        cls, total: np.ndarray, members: int, max_features: int | None = None
    ) -> Centroid:
        """L2-normalize the largest entries of the dense ``total``; lower indices win ties."""
        nonzero = np.flatnonzero(total)
        top_features = np.sort(
            nonzero[np.argsort(-total[nonzero], kind="stable")[:max_features]]
        )
        weights = total[top_features] / np.sqrt(np.square(total[top_features]).sum())
        return cls(top_features.astype(np.int32), weights.astype(np.float32), members)


class CentroidIndex:
    """An inverted index that scores a vector only against centroids sharing a feature with it."""

    def __init__(self, centroids: Sequence[Centroid], dimensions: int):
        centroid_ids, features, weights = centroids_to_vectors(centroids)
        order = np.argsort(features, kind="stable")
        self._count = len(centroids)
        self._offsets = arrays.sizes_to_offsets(
            np.bincount(features, minlength=dimensions)
        )
        self._owners = centroid_ids[order].astype(np.int32)
        self._weights = weights[order]

    def nearest(
        self, vectors: SparseVectors, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid and its cosine similarity for ``count`` unit vectors.

        Ties go to the lowest centroid index.
        """
        rows, features, weights = vectors
        clusters = np.zeros(count, np.intp)
        scores = np.zeros(count)
        batch_size = max(_COSINES_PER_BATCH // self._count, 1)
        for start, stop in pairwise([*range(0, count, batch_size), count]):
            span = slice(*np.searchsorted(rows, [start, stop]))
            cosines = self._cosines(
                rows[span] - start, features[span], weights[span], stop - start
            )
            clusters[start:stop], scores[start:stop] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1)
        return clusters, scores

    def _cosines(
        self, rows: np.ndarray, features: np.ndarray, weights: np.ndarray, count: int
    ) -> np.ndarray:
        starts = self._offsets[features]
        row_offsets = rows * self._count
        sizes = self._offsets[features + 1] - starts
        cosines = np.zeros(count * self._count)
        batch_starts = arrays.run_starts(
            arrays.sizes_to_offsets(sizes)[:-1] // _POSTINGS_PER_BATCH
        )
        for a, b in pairwise([*batch_starts, len(rows)]):
            postings = arrays.concat_ranges(starts[a:b], sizes[a:b])
            sums = np.bincount(
                np.repeat(row_offsets[a:b] - row_offsets[a], sizes[a:b])
                + self._owners.take(postings),
                np.repeat(weights[a:b], sizes[a:b]) * self._weights.take(postings),
            )
            cosines[row_offsets[a] : row_offsets[a] + len(sums)] += sums
        return cosines.reshape(count, self._count)


@dataclass(frozen=True)
class KMeans:
    """Spherical k-means with up to ``clusters`` centroids per group.

    Each centroid is truncated to its ``max_features`` largest entries.
    """

    dimensions: int
    clusters: int
    max_features: int
    steps: int = 6

    def fit(self, vectors: DataFrame) -> dict[str, list[Centroid]]:
        """Fit centroids per ``label`` on materialized unit vectors in ``PACKED_VECTOR_SCHEMA``."""
        initial_cluster = f"pmod(hash(features), {self.clusters}) AS cluster"
        df = vectors.selectExpr(
            "label", initial_cluster, "1L AS members", "features", "weights"
        )
        centroids = {}
        for _ in range(self.steps):
            centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
            partial_sums_df = map_batches(
                df, _CLUSTER_SCHEMA, self._partial_sums, centroids_bc
            )
            sorted_df = partial_sums_df.repartition("label").sortWithinPartitions(
                "label"
            )
            centroid_table = map_batches(
                sorted_df, _CLUSTER_SCHEMA, self._centroids
            ).toArrow()
            centroids_bc.destroy()
            centroids = {}
            for row in sorted(
                centroid_table.to_pylist(), key=itemgetter("label", "cluster")
            ):
                vector = np.frombuffer(row["features"], "i4"), np.frombuffer(
                    row["weights"], "f4"
                )
                centroids.setdefault(row["label"], []).append(
                    Centroid(*vector, row["members"])
                )
        return centroids

    def _partial_sums(
        self, batches: Iterator[pa.RecordBatch], centroids_bc: Broadcast
    ) -> Iterator[list]:
        for label, cluster, members, total in self._add_up(batches, centroids_bc.value):
            nonzero = np.flatnonzero(total)
            yield [
                [label],
                [cluster],
                [members],
                *pack_vectors((0 * nonzero, nonzero, total[nonzero]), 1),
            ]

    def _centroids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for label, cluster, members, total in self._add_up(batches, {}):
            features, weights, _ = Centroid.of_sum(total, members, self.max_features)
            yield [
                [label],
                [cluster],
                [members],
                [features.tobytes()],
                [weights.tobytes()],
            ]

    def _add_up(
        self, batches: Iterator[pa.RecordBatch], centroids: dict[str, list[Centroid]]
    ) -> Iterator[tuple[str, int, int, np.ndarray]]:
        """Sum each label run by nearest centroid, or by ``cluster`` if it has no ``centroids``."""
        for label, runs in groupby(_iter_label_runs(batches), itemgetter(0)):
            index = (
                CentroidIndex(centroids[label], self.dimensions)
                if label in centroids
                else None
            )
            totals = np.zeros((self.clusters, self.dimensions))
            members = np.zeros(self.clusters)
            for _, run in runs:
                rows, features, weights = vectors = unpack(run)
                assignments = (
                    index.nearest(vectors, len(run))[0]
                    if index
                    else run["cluster"].to_numpy()
                )
                flat_indices = assignments[rows] * np.intp(self.dimensions) + features
                np.add.at(totals.reshape(-1), flat_indices, weights.astype(float))
                members += np.bincount(assignments, run["members"], self.clusters)
            for cluster in np.flatnonzero(totals.any(axis=1)):
                yield label, int(cluster), int(members[cluster]), totals[cluster]


def centroids_to_vectors(centroids: Sequence[Centroid]) -> SparseVectors:
    """Convert one or more centroids to sparse vectors with zero-based row indices."""
    features, weights, _ = zip(*centroids)
    rows = np.repeat(np.arange(len(centroids)), [*map(len, features)])
    return rows, np.concatenate(features), np.concatenate(weights)


def pack_vectors(vectors: SparseVectors, count: int) -> list[pa.Array]:
    """Serialize ``count`` vectors to the ``PACKED_VECTOR_SCHEMA`` columns."""
    rows, features, weights = vectors
    offsets = np.searchsorted(rows, np.arange(count + 1))
    columns = features.astype(np.int32), weights.astype(np.float32)
    return [arrays.to_binary_array(column, offsets) for column in columns]


def unpack(batch: pa.RecordBatch) -> SparseVectors:
    """Deserialize sparse vectors from a batch with the ``PACKED_VECTOR_SCHEMA`` columns."""
    (features, offsets), (weights, _) = map(
        arrays.flat_bytes, (batch["features"], batch["weights"])
    )
    return (
        arrays.owners(offsets // 4),
        features.view(np.int32),
        weights.view(np.float32),
    )


def _iter_label_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise([*arrays.run_starts(labels), len(batch)]):
            yield labels[start], batch[start:stop]
