"""Ingestion of do-not-text lists delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, lpad

from muster.functions.phones import missing_key_reason
from muster.operators.exclusions import get_listed_phones
from muster.storage.csv_files import read_large_csv
from muster.storage.scratch import materialize
from muster.storage.snapshots import StoredTable

# Read cell numbers as strings to preserve plus signs and leading zeros.
DELIVERY_SCHEMA = {"table_name": "string", "cell": "string"}


class ExclusionTable:
    """Phone numbers from imported exclusion lists, with a quarantine table for invalid ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.phones = StoredTable(spark, f"{path}/phones")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def import_files(self, path: str) -> DataFrame:
        """Idempotently merge the CSV files at ``path`` and return summary counts per list.

        The quarantine has one row per file, list and cell, with the ``reason`` and ``row_count``.
        """
        input_df = read_large_csv(self.spark, path, DELIVERY_SCHEMA).select(
            "file",
            coalesce("table_name", lit("")).alias("table_name"),
            "cell",
            missing_key_reason(col("cell")).alias("reason"),
        )
        input_df = materialize(input_df, "delivery")

        rejected_groups = input_df.dropna(subset=["reason"]).groupBy(input_df.columns)
        _merge_distinct(
            self.quarantine, rejected_groups.agg(count("*").alias("row_count"))
        )
        phones = _merge_distinct(self.phones, get_listed_phones(input_df))

        return (
            input_df.groupBy("table_name")
            .agg(count("*").alias("rows_read"), count("reason").alias("rows_rejected"))
            .join(phones.groupBy("table_name").count(), "table_name", "left")
            .withColumnRenamed("count", "phones")
            .fillna(0)
        )

    def cells(self) -> DataFrame:
        """Return the imported phone numbers as list rows with ``table_name`` and ``cell``."""
        cell = lpad(col("phone").cast("string"), 10, "0")
        return self.phones.read().select("table_name", cell.alias("cell"))


def _merge_distinct(table: StoredTable, df: DataFrame) -> DataFrame:
    return table.update(
        lambda existing: df.unionByName(existing).distinct(), empty=df.limit(0)
    )
