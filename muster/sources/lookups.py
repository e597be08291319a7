"""Accessors for the three small reference datasets in the ``lookups`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def categories(lookups: DataFrame) -> DataFrame:
    """Return each ``campaign_id`` with its ``category_name`` and ``category_title``."""
    return lookups.filter(col("kind") == "category").selectExpr(
        "id AS campaign_id", "code AS category_name", "label AS category_title"
    )


def states(lookups: DataFrame) -> DataFrame:
    """Return one row per ``state`` code, with its ``state_name``."""
    by_state = lookups.filter(col("kind") == "state").groupBy(
        col("code").alias("state")
    )
    return by_state.agg(F.min("label").alias("state_name"))


def blocked_name_patterns(lookups: DataFrame) -> DataFrame:
    """Return the ``name_pattern`` values for first names that must not appear in a message."""
    blocked_names = lookups.filter(col("kind") == "blocked_name")
    return blocked_names.selectExpr("code AS name_pattern").dropna()
