"""Pair each document with its successor without an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from muster.llm.corpus import select_id_and_text, deduplicate_by_id
from muster.operators.skew import get_shuffle_partitions


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` by ascending id, wrapping from last to first.

    Ids are range-partitioned, with the partition index in ``arc``. Each partition also gets a copy
    of the next partition's first document (``is_guest``), so texts are shuffled only once. Null
    texts become empty strings, and long texts are not truncated. A single document is its own
    successor, and empty input returns no rows. Documents are keyed by id (see the package
    docstring), and other columns are ignored.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned_ids = texts.select("doc_id").repartitionByRange(
        num_partitions, "doc_id"
    )
    min_ids = (
        partitioned_ids.withColumn("arc", spark_partition_id())
        .groupBy("arc")
        .agg(F.min("doc_id"))
    )
    # Collects one id per partition, as many as Spark itself holds for range partitioning.
    lower_bounds = sorted(min_id for _, min_id in min_ids.collect()) or [0]
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in lower_bounds)})")

    is_first = col("doc_id") == get(bounds_array, col("arc"))
    replica_flags = when(is_first, lit([False, True])).otherwise(lit([False]))
    partition_window = Window.partitionBy("arc").orderBy("is_guest", "doc_id")
    return (
        texts.withColumn(
            "arc", _binary_search_floor(bounds_array, len(lower_bounds), col("doc_id"))
        )
        .withColumn("is_guest", explode(replica_flags))
        .withColumn(
            "arc", pmod(col("arc") - col("is_guest").cast("int"), len(lower_bounds))
        )
        .repartitionById(len(lower_bounds), "arc")
        .withColumn("next_text", lead("text").over(partition_window))
        .filter("NOT is_guest")
        .select("doc_id", "text", "next_text")
    )


def _binary_search_floor(sorted_array: Column, size: int, value: Column) -> Column:
    """Return the index of the last element <= ``value``, in 20 steps for a million partitions."""
    strides = lit([1 << power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
