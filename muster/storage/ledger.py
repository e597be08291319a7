"""The ledger of which list was pulled for which job and state, shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.session import literal_table
from muster.sources.schemas import TABLE_SCHEMAS, conform_to_schema, to_ddl
from muster.storage.snapshots import StoredTable, get_published_versions

LEDGER_SCHEMA = TABLE_SCHEMAS["ledger"]


class Ledger:
    """A ledger stored as one small table per list, modified only by that list's writers.

    Recording a list therefore never overwrites another, costs the same regardless of ledger size,
    and needs no lock that could go stale after a crash. Each list's rows are replaced atomically.
    Rows imported from another ledger serve as a fallback until their list is recorded here.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._adopted = StoredTable(spark, path)
        self._by_list = f"{self._adopted.path}/lists"

    def adopt(self, df: DataFrame) -> None:
        """Import all rows of another ledger, replacing any previous import."""
        self._adopted.write(conform_to_schema(df, LEDGER_SCHEMA, "ledger"))

    def table(self, name: str) -> StoredTable:
        """Return the ledger table for the list ``name``, which must already be validated."""
        return StoredTable(self.spark, f"{self._by_list}/{name}")

    def read(self, beneath: DataFrame | None = None) -> DataFrame:
        """Return the current ledger, falling back to the rows of ``beneath`` for missing lists.

        The result is a snapshot and does not change when lists are recorded later.
        """
        recorded_versions = get_published_versions(self.spark, self._by_list)
        imported_version = self._adopted.newest()
        fallback_df = (
            literal_table(self.spark, LEDGER_SCHEMA) if beneath is None else beneath
        )
        if imported_version:
            imported_df = self._adopted.read(imported_version)
            fallback_df = imported_df.unionByName(
                fallback_df.join(imported_df, "table_name", "left_anti")
            )
        if not recorded_versions:
            return fallback_df
        paths = (version.path for version in recorded_versions.values())
        recorded_df = self.spark.read.schema(to_ddl(LEDGER_SCHEMA)).parquet(*paths)
        is_replaced = col("table_name").isin(*recorded_versions).eqNullSafe(True)
        return recorded_df.unionByName(fallback_df.filter(~is_replaced))
