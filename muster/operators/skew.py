"""Skew-aware joins, rankings and running totals.

A default ZIP, a placeholder phone, a rally or a nationwide list can each account for a third of a
table. Adaptive query execution (AQE) never splits a window partition, and it detects join skew
from input size rather than output fan-out. These functions estimate group sizes first and split
only the hot groups. The estimates affect partitioning only, never the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from muster.storage.scratch import materialize, get_observed_metrics

HOT_ROWS_SETTING = "spark.muster.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000
# The sampling fraction is chosen to yield about this many rows from the smallest hot group.
_SAMPLED_THRESHOLD = 200
# Target input rows per task, allowing for a fan-out of about 20x.
_ROWS_PER_TASK = 250_000
SALT = "_salt"

# Maps each hot group's key hash to the number of buckets to split the group into.
HotGroups = Mapping[int, int]
Order = Sequence[Column | str]


def get_hot_row_threshold(spark: SparkSession) -> int:
    """Return the row count that a group must exceed to be considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(table: DataFrame) -> int:
    """Estimate the task count for a materialized ``table``, as a multiple of the cluster's cores.

    AQE would size the tasks by their compressed input and ignore the fan-out.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    count = (
        get_observed_metrics(table)["rows"]
        if get_observed_metrics(table)
        else table.count()
    )
    return cores * (1 + count // (cores * _ROWS_PER_TASK))


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> HotGroups:
    """Estimate which groups would skew a shuffle. Runs one job over a sample of the keys.

    A group is hot if its row count times ``fan_out`` exceeds ``get_hot_row_threshold`` and it is
    larger than half an average partition, so there are fewer than two hot groups per partition.
    Scratch tables have known row counts: small ones are skipped and large ones sampled sparsely.
    """
    max_groups = 2 * get_shuffle_partitions(rows.sparkSession)
    row_count = get_observed_metrics(rows).get("rows")
    bucket_size = max(get_hot_row_threshold(rows.sparkSession) // fan_out, 1)
    threshold = max(bucket_size, (row_count or 0) // max_groups)
    if row_count is not None and row_count <= threshold:
        return {}
    sampled_threshold = min(threshold, _SAMPLED_THRESHOLD)
    fraction = sampled_threshold / threshold
    sampled = rows.select(xxhash64(*keys).alias("key")).sample(fraction, 0)
    large_groups = (
        sampled.rollup("key").count().filter(col("count") > sampled_threshold)
    )

    sizes = dict(large_groups.orderBy(desc("count")).take(max_groups + 1))
    cutoff = max(sampled_threshold, sizes.pop(None, 0) / max_groups)
    return {
        key: min(
            2 ** math.ceil(math.log2(size / fraction / bucket_size)), 2 * max_groups
        )
        for key, size in sizes.items()
        if size > cutoff
    }


def is_in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate that checks whether the hash of a row's ``keys`` is in ``hashes``."""
    # A SQL string sends thousands of values to the JVM in one call instead of one call each.
    columns = ", ".join(f"`{key}`" for key in keys)
    return expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of a table of primitive columns."""
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return zeroifnull(F.sum(sum(string_sizes, lit(8 * len(rows.columns)))))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a scratch table's ``bytes`` metric is within the broadcast threshold."""
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return get_observed_metrics(table)["bytes"] <= int(number) * 1024 ** [
        "",
        *"kmgtp",
    ].index(unit)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotGroups | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys``, salting hot keys. Supports inner and left joins.

    Spark decides whether to broadcast the lookup based on its size. Unless ``hot`` is given,
    skew detection adds a scan of ``rows``, so it should be a source or a materialized table.
    """
    rows, lookup, keys = salt_hot_keys(
        rows, lookup, keys, find_hot_groups(rows, keys) if hot is None else hot
    )
    return rows.join(lookup, keys, how).drop(SALT)


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: HotGroups
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, with ``SALT`` added if any group is hot.

    Rows with a hot key are spread across salt buckets. Only hot keys' lookup rows are replicated.
    """
    if not hot:
        return rows, lookup, list(keys)
    num_buckets = _pieces(keys, hot)
    # The partition ID separates exact duplicates, and a retried task computes the same salts.
    hashable_columns = (
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    )
    row_salt = pmod(
        xxhash64(spark_partition_id(), *hashable_columns), num_buckets
    ).cast("int")
    lookup_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        rows.withColumn(SALT, row_salt),
        lookup.withColumn(SALT, lookup_salts),
        [*keys, SALT],
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group by ``order``. Column names sort ascending, nulls last.

    Spark applies the limit inside every task before the shuffle (``WindowGroupLimit``), so even
    the largest group shuffles only one row per task.
    """
    window = group_window(keys).orderBy(*nulls_last(order))
    return (
        rows.withColumn("_nth", row_number().over(window))
        .filter("_nth = 1")
        .drop("_nth")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add a bigint column ``name`` with the 1-based row number within each group by ``order``."""
    return _with_running_totals(rows, keys, order, {name: lit(1)}, hot, is_count=True)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``amounts``.

    Non-skewed groups use a window. Hot groups are range-partitioned, summed within each partition
    and then offset by the totals of the preceding partitions. Unless an empty ``hot`` is passed,
    ``rows`` is scanned several times and should be a source or a materialized table.
    """
    return _with_running_totals(rows, keys, order, amounts, hot, is_count=False)


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Spark's sort compares an eight-byte prefix first, and IDs and list names share their prefixes.
    Prepending the first key's hash resolves most comparisons on the prefix alone.
    """
    return Window.partitionBy(xxhash64(keys[0]), *keys)


def nulls_last(order: Order) -> list[Column]:
    """Convert column names in ``order`` to ascending, nulls-last sort expressions."""
    return [asc_nulls_last(term) if isinstance(term, str) else term for term in order]


def _with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
    hot: HotGroups | None,
    is_count: bool,
) -> DataFrame:
    hot = find_hot_groups(rows, keys) if hot is None else hot
    order = nulls_last(order)
    if not hot:
        return _with_window_totals(rows, keys, order, amounts)

    is_hot = is_in_groups(keys, hot)
    num_partitions = min(sum(hot.values()), get_shuffle_partitions(rows.sparkSession))
    partitioned = _materialize_range_partitions(
        rows.filter(is_hot), keys, order, num_partitions
    )
    with_offsets = partitioned.join(
        _partition_offsets(partitioned, amounts), ["_group", "_slice"]
    )
    if is_count:
        subtotals = with_offsets.withColumns(
            dict.fromkeys(amounts, expr("_row - _first_row + 1"))
        )
    else:
        subtotals = _with_window_totals(with_offsets, [*keys, "_slice"], order, amounts)
    totals = ((col(name) + col("_before")[name]).alias(name) for name in amounts)
    non_skewed = _with_window_totals(rows.filter(~is_hot), keys, order, amounts)
    return non_skewed.unionByName(subtotals.select(*rows.columns, *totals))


def _with_window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: list[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    window = (
        group_window(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def _materialize_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: list[Column], num_partitions: int
) -> DataFrame:
    """Range-partition and sort ``rows``, adding a partition ID (``_slice``) and row ID (``_row``).

    Range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    # Use the source partition ID as a tiebreaker for rows with identical sort keys.
    partitioned = (
        rows.withColumn("_slice", spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order, "_slice")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    return materialize(partitioned, "slices").withColumn("_group", struct(*keys))


def _partition_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Return ``_first_row`` and the preceding totals (``_before``) per group and partition."""
    totals = partitioned.groupBy("_group", "_slice").agg(
        F.min("_row").alias("_first_row"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(zeroifnull(F.sum(name).over(window)).alias(name) for name in amounts)
    )
    # Safe to broadcast at any input size: at most one row per hot group plus one per partition.
    return broadcast(
        totals.select("_group", "_slice", "_first_row", offsets.alias("_before"))
    )


def _pieces(keys: Sequence[str], hot: HotGroups) -> Column:
    """Return each row's bucket count. Counts are powers of two, so few set lookups are needed."""
    num_buckets = lit(1)
    for count in sorted(set(hot.values())):
        key_hashes = [key for key, value in hot.items() if value == count]
        num_buckets = when(is_in_groups(keys, key_hashes), count).otherwise(num_buckets)
    return num_buckets
