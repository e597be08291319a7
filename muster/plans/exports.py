"""CSV exports partitioned by list, city, event day or maximum file size.

Each export takes list rows with a ``table_name``, writes the files on the executors, and returns
the rows read back with their partition columns. Row order within each file is randomized by
``seed``, so that a partially sent file covers all its events evenly.

A rerun overwrites the target. The target is either a path or a ``CsvExport``, which also specifies
where the previous export is archived.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    log2,
    row_number,
    when,
    xxhash64,
)

from muster.errors import InvalidSetting
from muster.operators.skew import find_hot_groups, running_totals, salted_join
from muster.settings import DEFAULT_SEED
from muster.storage.csv_files import (
    CsvExport,
    safe_folder_name,
    header_bytes,
    record_bytes,
)
from muster.storage.scratch import materialize

# Maximum file size, in bytes, that the texting tool accepts.
UPLOAD_LIMIT = 18 * 1024 * 1024
# Minimum number of hash buckets (runs) per file when sizing a list that spans multiple files.
_RUNS_PER_FILE = 16
_RUN = ["table_name", "_run"]

ExportTarget = CsvExport | str


def as_list_rows(list_df: DataFrame, name: str) -> DataFrame:
    """Add the ``table_name`` column to a published list."""
    return list_df.withColumn("table_name", lit(name))


def with_event_dates(rows: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add the shift's ``event_date`` to each row of a published list."""
    event_dates = shifts.selectExpr(
        "string(id) AS ak_event_id", "date(starts_at) AS event_date"
    )
    return salted_join(rows, event_dates, ["ak_event_id"], "left")


def export_by_list(
    rows: DataFrame,
    target: ExportTarget,
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the ``columns`` of each list to ``list=<name>``.

    No shuffle is needed because each file of a published list is already a random subset of it.
    """
    return _export(_with_list_folder(rows), target, columns, ["list"], seed)


def export_by_city(
    rows: DataFrame,
    target: ExportTarget,
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the ``columns`` of each event city's rows to ``city=<name>``."""
    # Rebalancing coalesces a small city into one file and splits a large one across tasks.
    rebalanced = rows.withColumn("city", safe_folder_name(col("city1"))).hint(
        "rebalance", "city"
    )
    return _export(rebalanced, target, columns, ["city"], seed)


def assign_day_batches(rows: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Assign a zero-based ``day_index`` and a ``batch`` to each list's event days.

    Batches are numbered from 1, and a new one begins at each index in ``cuts``.
    """
    if any(prev_cut >= next_cut for prev_cut, next_cut in pairwise([0, *cuts])):
        raise InvalidSetting(
            f"cut points must be positive and rising, not {list(cuts)}"
        )
    date_window = Window.partitionBy("table_name").orderBy("event_date")
    batch = sum(((col("day_index") >= cut).cast("int") for cut in cuts), lit(1))
    days = rows.select("table_name", "event_date").dropna().distinct()
    indexed_days = days.withColumn("day_index", row_number().over(date_window) - 1)
    return indexed_days.withColumn("batch", batch)


def export_by_day(
    rows: DataFrame,
    target: ExportTarget,
    columns: Sequence[str],
    batches: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the ``columns`` of each batch from ``assign_day_batches`` to ``list=<name>/batch=<n>``.

    Rows with a null ``event_date`` are dropped; ``undated_rows`` counts them.
    """
    batched = salted_join(
        rows.dropna(subset=["event_date"]), batches, ["table_name", "event_date"]
    )
    # The join may have partitioned rows by day, but each file must mix the days in its batch.
    repartitioned = _with_list_folder(batched).repartitionByRange(
        "list", "batch", _lot(columns, seed)
    )
    return _export(repartitioned, target, columns, ["list", "batch"], seed)


def undated_rows(rows: DataFrame) -> DataFrame:
    """Return each list's ``row_count`` of undated rows, which ``export_by_day`` drops."""
    undated = rows.filter(col("event_date").isNull())
    return undated.groupBy("table_name").agg(count("*").alias("row_count"))


def export_by_size(
    rows: DataFrame,
    target: ExportTarget,
    columns: Sequence[str],
    limit: int = UPLOAD_LIMIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write each list as files of at most ``limit`` bytes, one per ``list=<name>/part=<n>``.

    A list within the limit is written as one file. Larger lists are split by byte offset: each
    file holds the records that start within one stride, sized to leave room for the longest
    record. Records larger than half a file get their own file, so the file count is at most twice
    the minimum.
    """
    if limit < 1:
        raise InvalidSetting(f"the size limit must be positive, not {limit}")
    max_data_bytes = limit - header_bytes(columns)
    size = col("_bytes")
    is_large_record = size * 2 > max_data_bytes
    list_stats = (
        rows.select("table_name", record_bytes(columns).alias("_bytes"))
        .groupBy("table_name")
        .agg(
            (F.sum(size) <= max_data_bytes).alias("_fits"),
            count_if(is_large_record).alias("_bulky_records"),
            (max_data_bytes + 1 - F.max(when(~is_large_record, size))).alias("_stride"),
            ceil(log2(F.sum(size) / max(max_data_bytes, 1) * _RUNS_PER_FILE))
            .cast("int")
            .alias("_bits"),
        )
    )
    list_stats = materialize(list_stats, "list-sizes")
    hot_groups = find_hot_groups(rows, ["table_name"])

    parts = salted_join(
        rows, list_stats.filter("_fits"), ["table_name"], hot=hot_groups
    )
    parts = parts.withColumn("part", lit(1))
    if not (oversized_lists := list_stats.filter("NOT _fits")).isEmpty():
        records = salted_join(rows, oversized_lists, ["table_name"], hot=hot_groups)
        parts = parts.unionByName(
            _assign_parts_by_size(records, columns, is_large_record, seed).select(
                parts.columns
            )
        )
    repartitioned = _with_list_folder(parts).repartition("list", "part")
    return _export(repartitioned, target, columns, ["list", "part"], seed)


def summarize_exported_files(
    exported_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keys``, ``path``, ``bytes`` and number of ``records`` of each exported file."""
    file_metadata = exported_df.selectExpr(
        *keys, "_metadata.file_path path", "_metadata.file_size bytes"
    )
    return file_metadata.groupBy(file_metadata.columns).agg(count("*").alias("records"))


def _assign_parts_by_size(
    records: DataFrame, columns: Sequence[str], is_large_record: Column, seed: int
) -> DataFrame:
    """Assign each record a ``part`` from its starting byte offset in the hash-ordered list.

    Records whose hashes share their leading ``_bits`` form a contiguous bucket (``_run``). Bucket
    sizes determine their offsets, so only buckets that span multiple files need to be sorted.
    """
    sort_key = _lot(columns, seed)
    size = record_bytes(columns)
    records = records.withColumn(
        "_run", call_function("shiftright", sort_key, 64 - col("_bits"))
    )
    packed_bytes = when(is_large_record, 0).otherwise(col("_bytes"))
    buckets = (
        records.select(*_RUN, "_stride", size.alias("_bytes"))
        .groupBy(*_RUN, "_stride")
        .agg(
            count_if(is_large_record).alias("_bulky"),
            F.sum(packed_bytes).alias("_length"),
        )
    )
    bucket_sum_exprs = {"_bulky_so_far": col("_bulky"), "_stop": col("_length")}
    buckets = running_totals(
        materialize(buckets, "runs"), ["table_name"], ["_run"], bucket_sum_exprs
    ).selectExpr(
        *_RUN,
        "_bulky_so_far - _bulky AS _bulky_before",
        "_stop - _length AS _start",
        "_bulky = 0 AND (_stop - _length) div _stride = (_stop - 1) div _stride AS _is_whole",
    )
    buckets = materialize(buckets, "runs")
    hot_groups = find_hot_groups(records, _RUN)

    unsplit_df = salted_join(records, buckets.filter("_is_whole"), _RUN, hot=hot_groups)
    unsplit_df = unsplit_df.withColumn(
        "part", expr("_bulky_records + 1 + _start div _stride")
    )
    split_df = salted_join(
        records, buckets.filter("NOT _is_whole"), _RUN, hot=hot_groups
    )
    split_df = materialize(split_df.withColumn("_bytes", size), "split-runs")
    part_by_offset = expr("_bulky_records + 1 + (_start + _end - _bytes) div _stride")
    part = when(is_large_record, expr("_bulky_before + _nth_bulky")).otherwise(
        part_by_offset
    )
    record_sum_exprs = {"_nth_bulky": is_large_record.cast("int"), "_end": packed_bytes}
    split_df = running_totals(
        split_df, _RUN, [sort_key, *columns], record_sum_exprs
    ).withColumn("part", part)
    return unsplit_df.unionByName(split_df.select(unsplit_df.columns))


def _with_list_folder(rows: DataFrame) -> DataFrame:
    return rows.withColumn("list", safe_folder_name(col("table_name")))


def _lot(columns: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), *columns)


def _export(
    rows: DataFrame,
    target: ExportTarget,
    columns: Sequence[str],
    folders: Sequence[str],
    seed: int,
) -> DataFrame:
    randomized = rows.select(*columns, *folders).sortWithinPartitions(
        *folders, _lot(columns, seed)
    )
    export = CsvExport(rows.sparkSession, target) if isinstance(target, str) else target
    return export.write(randomized, folders)
