"""Mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2**14 registers give a standard error of 0.8% in at most 16 kB. Small sets are nearly exact.
_LOG2_REGISTERS = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch. Merge sketches with ``hll_union_agg``."""
    return hll_sketch_agg(column, _LOG2_REGISTERS)


def estimate(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
