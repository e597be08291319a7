"""Access to the campaign's input tables from Parquet files, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from muster.errors import InvalidSetting
from muster.session import run_concurrently, literal_table
from muster.sources.schemas import (
    TABLE_SCHEMAS,
    Schema,
    check_schema,
    conform_to_schema,
    to_ddl,
)


def _table(name: str) -> property:
    return property(lambda sources: sources.table(name))


class Sources:
    """The thirteen input tables, each loaded and validated against its schema on first use."""

    shifts = _table("shifts")
    shift_links = _table("shift_links")
    job_requests = _table("job_requests")
    lookups = _table("lookups")
    accounts = _table("accounts")
    contacts = _table("contacts")
    phones = _table("phones")
    constituents = _table("constituents")
    students = _table("students")
    pledge_cards = _table("pledge_cards")
    zip_pairs = _table("zip_pairs")
    past_lists = _table("past_lists")
    ledger = _table("ledger")

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources from ``<folder>/<name>.parquet`` files or directories."""
        return cls(
            spark, lambda name: read_parquet(spark, f"{folder}/{name}.parquet", name)
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources from the tables or views of ``database`` in the session's catalog."""
        return cls(
            spark,
            lambda name: conform_to_schema(
                spark.table(f"{database}.{name}"), get_table_schema(name), name
            ),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Sources:
        """Create sources from the given DataFrames. Omitted tables are empty."""
        return cls(
            spark, lambda name: literal_table(spark, get_table_schema(name))
        ).replacing(**frames)

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently, since each schema check reads from storage."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def replacing(self, **frames: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        overrides = {
            name: conform_to_schema(df, get_table_schema(name), name)
            for name, df in frames.items()
        }
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )


def get_table_schema(table_name: str) -> Schema:
    """Return the declared schema of an input table."""
    if table_name not in TABLE_SCHEMAS:
        raise InvalidSetting(
            f"unknown table {table_name!r}; known: {', '.join(TABLE_SCHEMAS)}"
        )
    return TABLE_SCHEMAS[table_name]


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``table_name``.

    The file schema is validated first, because Spark would otherwise read a missing column as
    nulls, and a missing score or cell number would cause excluded people to be texted.
    """
    schema = get_table_schema(table_name)
    check_schema(spark.read.parquet(path), schema, f"{table_name} at {path}")
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(get_table_schema(table_name)))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
