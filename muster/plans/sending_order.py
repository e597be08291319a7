"""Seeded random sending order, so that a partially sent list covers all its events evenly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from muster.operators.skew import find_hot_groups, number_rows
from muster.storage.scratch import materialize

_COPIES_PER_ROW = 1_000


def sort_for_sending(list_rows: DataFrame, seed: int) -> DataFrame:
    """Assign each row a ``position`` within its list, and sort by list and position.

    The order depends only on the seed and the row values, not on the input's order or
    partitioning. ``list_rows`` should be a source or a stored table.
    """
    columns = list_rows.columns
    hot_groups = find_hot_groups(list_rows, ["table_name"])
    sort_key = xxhash64(lit(seed).cast("bigint"), "_copy", *columns)
    hashed = _with_duplicate_index(list_rows, is_large=bool(hot_groups)).withColumn(
        "_lot", sort_key
    )
    numbered = number_rows(
        hashed, ["table_name"], ["_lot", "_copy", *columns], "position", hot_groups
    )
    return numbered.select("position", *columns).orderBy("table_name", "position")


def _with_duplicate_index(df: DataFrame, is_large: bool) -> DataFrame:
    """Add a ``_copy`` index so that duplicate rows hash to independent positions.

    Duplicates are counted and then exploded in chunks, so that a row with millions of duplicates
    does not skew a single task.
    """
    chunks = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    chunks = chunks.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_ROW)))
    )
    if is_large:
        chunks = materialize(chunks, "copies")
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        extra_chunks = chunks.filter("_first > 1").repartition(
            num_partitions, "_first", *df.columns
        )
        chunks = chunks.filter("_first = 1").unionByName(extra_chunks)
    last_index = least(col("_first") + _COPIES_PER_ROW - 1, col("_copies"))
    return chunks.select(
        *df.columns, explode(sequence("_first", last_index)).alias("_copy")
    )
