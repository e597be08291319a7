"""Tests for vantage-point trees against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from muster import InvalidSetting
from muster.llm.neighbours import build_index, find_nearest_neighbours, compute_recall
from tests.llm.support import with_conflicting_columns
from tests.support import rows

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]


def table(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force(vectors, queries, k):
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query in queries:
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        neighbours = sorted(
            set(range(len(vectors))) - {query}, key=lambda row: (-scores[row], row)
        )
        yield from (
            (query, rank, row, scores[row])
            for rank, row in enumerate(neighbours[:k], 1)
        )


def test_relaxation_of_one_is_exact_and_larger_values_reduce_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 6))
    vectors[::3] = vectors[0]
    docs = table(spark, vectors.tolist())
    index = build_index(docs, leaf_rows=4)
    queries = docs.filter("vec_id % 20 = 0")
    exact = find_nearest_neighbours(index, queries, 5)
    assert rows(exact) == list(brute_force(vectors, range(0, 3000, 20), 5))

    moderate_recall, aggressive_recall = (
        compute_recall(find_nearest_neighbours(index, queries, 5, f), exact)
        for f in (2, 100)
    )
    assert aggressive_recall < 0.9 <= moderate_recall


def test_handles_edge_case_vectors_and_ids(spark):
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e300],
        [-3e-300, 0.0],
        [1.0, 2.0, 3.0],
        [1.0, 0.0],
        [1.0, 0.0],
    ]
    docs = table(
        spark, [*valid_vectors, *INVALID_VECTORS], [1, 2, 3, 4, 1, None, *range(10, 16)]
    )
    docs = with_conflicting_columns(docs, "shard", "score", "rank")
    cos_45 = pytest.approx(math.sqrt(0.5))
    cos_135 = pytest.approx(-math.sqrt(0.5))
    assert rows(find_nearest_neighbours(build_index(docs), docs, 5)) == [
        *[(1, 1, 2, cos_45), (1, 2, 3, -1.0)],
        *[(2, 1, 1, cos_45), (2, 2, 3, cos_135)],
        *[(3, 1, 2, cos_135), (3, 2, 1, -1.0)],
    ]


def test_empty_index_returns_no_neighbours_and_invalid_relaxation_is_rejected(spark):
    index = build_index(table(spark, []))
    assert find_nearest_neighbours(index, table(spark, [[1.0]]), 5).collect() == []
    with pytest.raises(InvalidSetting):
        find_nearest_neighbours(index, table(spark, []), 5, relaxation=0.5)
