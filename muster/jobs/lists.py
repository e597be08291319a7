"""Jobs that review, correct, sort and export the archived lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct

from muster.functions.clock import format_day
from muster.jobs.campaign import (
    EXCLUSION_MARK,
    NOW,
    RULES,
    Campaign,
    resolve_output_folder,
)
from muster.operators import exclusions
from muster.plans import exports
from muster.plans.corrections import Correction, correct
from muster.plans.sending_order import sort_for_sending
from muster.plans.settlements import settle
from muster.plans.withdrawals import withdraw
from muster.reports import lists as reports
from muster.reports import overlaps
from muster.sources.schemas import LIST_ROWS_SCHEMA
from muster.sources.tables import Sources
from muster.storage.csv_files import CsvExport, resolve_archive_path
from muster.storage.scratch import materialize
from muster.storage.snapshots import StoredTable

_EXPORTED = tuple(LIST_ROWS_SCHEMA)


def active_exclusion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists the weekly pull must exclude because their events are still upcoming."""
    campaign = Campaign(spark, data_dir)
    counts = campaign.sources.past_lists.groupBy("table_name").agg(
        count("*").alias("list_rows")
    )
    return campaign.active_lists.join(counts, "table_name", "left").fillna(0)


def excluded_phones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the phones excluded from the weekly pull, and write cell values with no phone key."""
    rows = Campaign(spark, data_dir).excluded_rows
    _table(spark, output, "keyless_cells").write(exclusions.keyless_cells(rows))
    return (
        exclusions.get_listed_phones(rows)
        .groupBy("phone")
        .agg(count("*").alias("lists"))
    )


def unusable_exclusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cell values on excluded lists that yield no phone key, with reasons to aid cleanup."""
    return exclusions.keyless_cells(Campaign(spark, data_dir).excluded_rows)


def exclusion_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones that were added to a list while still on an earlier active list."""
    sources = Sources.from_folder(spark, data_dir)
    return overlaps.exclusion_breaches(sources.past_lists, sources.ledger)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the ledger and stored lists that cause incorrect exclusions."""
    sources = Sources.from_folder(spark, data_dir)
    return reports.ledger_audit(sources.past_lists, sources.ledger)


def list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phones shared by each pair of lists."""
    return overlaps.list_overlap(_read_past_lists(spark, data_dir))


def weekly_ask_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly ask counts per phone with the target of one or two asks."""
    return reports.weekly_ask_saturation(_read_past_lists(spark, data_dir))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct phones texted per state from stored sketches."""
    sources = Sources.from_folder(spark, data_dir)
    sketches = reports.weekly_phone_sketches(sources.past_lists, sources.shifts)
    return reports.weekly_reach(_table(spark, output, "weekly_phones").write(sketches))


def copy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipients of each distinct message in every list."""
    return reports.copy_review(_read_past_lists(spark, data_dir))


def list_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and one sample row for each list."""
    return reports.list_preview(_read_past_lists(spark, data_dir))


def patch_list_copy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists, then standardize HQ venues and debate titles and rebuild the sentences."""
    table = _table(spark, output, "corrected_lists")
    table.write(_read_past_lists(spark, data_dir).select(*_EXPORTED))
    corrections = [
        Correction.where_containing("venue1", "HQ", "the Field Office"),
        Correction.where_containing("event_title1", "debate", "Debate Watch Party"),
        Correction.rebuild_sentence(),
    ]
    return correct(table, corrections)


def shuffle_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = RULES.seed,
) -> DataFrame:
    """Write every list in a reproducible random sending order."""
    sorted_df = sort_for_sending(
        _read_past_lists(spark, data_dir).select(*_EXPORTED), seed
    )
    stored_df = _table(spark, output, "sending_order").write(sorted_df)
    return stored_df.select(
        "table_name", "position", "external_id", "cell", "ak_event_id"
    )


def withdraw_opt_outs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists, then remove unsent rows whose phone is on a do-not-text list."""
    output = resolve_output_folder(spark, output)
    table = _table(spark, output, "screened_lists")
    stored_df = table.write(_read_past_lists(spark, data_dir))
    opt_outs = stored_df.filter(col("table_name").contains(EXCLUSION_MARK))
    _table(spark, output, "keyless_cells").write(exclusions.keyless_cells(opt_outs))
    return withdraw(table, opt_outs)


def settle_double_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists, then remove unsent rows whose phone remains on an earlier open list."""
    sources = Sources.from_folder(spark, data_dir)
    table = _table(spark, output, "settled_lists")
    table.write(sources.past_lists)
    return settle(table, sources.ledger, NOW)


def export_list_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Export every list as CSV and return the rows read back."""
    rows = _read_past_lists(spark, data_dir)
    target = _create_csv_export(spark, output, archive, "by_list")
    return exports.export_by_list(rows, target, _EXPORTED).select(*_EXPORTED)


def export_by_city(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Export CSV partitioned by event city and return row, list and cell counts per city."""
    rows = _read_past_lists(spark, data_dir)
    target = _create_csv_export(spark, output, archive, "by_city")
    return (
        _fill_null_list_names(exports.export_by_city(rows, target, _EXPORTED))
        .groupBy("city", "city1")
        .agg(
            count("*").alias("row_count"),
            count_distinct("table_name").alias("lists"),
            count_distinct("cell").alias("cells"),
        )
        .drop("city")
    )


def export_by_day_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[int] = (4,),
    archive: str | None = None,
) -> DataFrame:
    """Export each list in batches of event days and count the exported rows per day."""
    rows = _read_past_lists(spark, data_dir)
    output = resolve_output_folder(spark, output)
    target = _create_csv_export(spark, output, archive, "by_day")
    batches = materialize(exports.assign_day_batches(rows, cuts), "days")
    _table(spark, output, "undated_rows").write(exports.undated_rows(rows))
    exported_df = exports.export_by_day(rows, target, _EXPORTED, batches)
    keys = ["table_name", "event_date", "batch"]
    counts = (
        _fill_null_list_names(exported_df)
        .groupBy(keys)
        .agg(count("*").alias("row_count"))
    )
    return (
        batches.join(counts, keys)
        .withColumn("day1", format_day(col("event_date")))
        .select("table_name", "event_date", "day1", "day_index", "batch", "row_count")
    )


def export_size_capped(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = exports.UPLOAD_LIMIT,
    archive: str | None = None,
) -> DataFrame:
    """Export each list in files split by the upload size limit and return file statistics."""
    rows = _read_past_lists(spark, data_dir)
    target = _create_csv_export(spark, output, archive, "by_size")
    exported_df = exports.export_by_size(rows, target, _EXPORTED, limit)
    file_stats = _fill_null_list_names(
        exports.summarize_exported_files(exported_df, ["table_name"])
    )
    return file_stats.groupBy("table_name").agg(
        F.sum("records").alias("row_count"),
        count("*").alias("file_count"),
        F.max("bytes").alias("largest_file_bytes"),
        bool_and((col("bytes") <= limit) | (col("records") == 1)).alias("within_limit"),
    )


def _read_past_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.from_folder(spark, data_dir).past_lists


def _table(spark: SparkSession, output: str | None, name: str) -> StoredTable:
    return StoredTable(spark, f"{resolve_output_folder(spark, output)}/{name}")


def _create_csv_export(
    spark: SparkSession, output: str | None, archive: str | None, name: str
) -> CsvExport:
    """Create a CSV export under ``output`` that archives previous runs outside that folder."""
    output = resolve_output_folder(spark, output)
    return CsvExport(
        spark, f"{output}/{name}", resolve_archive_path(spark, output, archive)
    )


def _fill_null_list_names(exported_df: DataFrame) -> DataFrame:
    """Restore empty list names that CSV reads back as null; source names are never null."""
    return exported_df.fillna("", ["table_name"])
