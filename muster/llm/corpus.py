"""Shared helpers for reading and normalizing documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from muster.errors import InvalidSetting
from muster.operators.skew import HotGroups, find_hot_groups

# Approximate processing cost of a row representing a text or passage, relative to a plain row.
_ROW_COST = 100


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each non-null ``doc_id``.

    The ids are checked for duplicates first, to avoid shuffling full rows when there are none.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    nested_df = docs.select("doc_id", struct("*").alias("row"))
    sort_key = struct(sanitize_text("row.text"), to_json("row"))
    return (
        nested_df.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` with the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def find_hot_keys(df: DataFrame, key: str) -> HotGroups:
    """Find the skewed values of ``key`` that need salting when joining the scratch table ``df``."""
    return find_hot_groups(df, [key], _ROW_COST)


def with_struct_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct_col`` to ``df`` as top-level columns."""
    return df.withColumns({name: struct_col[name] for name in names})


def require(condition: bool, message: str) -> None:
    """Validate a parameter before any data is read, raising ``InvalidSetting`` on failure."""
    if not condition:
        raise InvalidSetting(message)
