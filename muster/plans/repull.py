"""Compute per-person assignment changes and merge them into a stored assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from muster.storage.snapshots import StoredTable

ASSIGNMENT_COLUMNS = ("external_id", "event_id", "phone")


def diff_assignments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per person who was ``added``, ``removed`` or whose shift or phone ``changed``."""
    before = old_df.selectExpr(
        "external_id", "event_id AS old_event_id", "phone AS old_phone"
    )
    after = new_df.selectExpr(
        "external_id", "event_id AS new_event_id", "phone AS new_phone"
    )
    change_type = (
        when(col("old_event_id").isNull(), "added")
        .when(col("new_event_id").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, "external_id", "full")
        .filter("NOT (old_event_id <=> new_event_id AND old_phone <=> new_phone)")
        .select(
            "external_id",
            change_type.alias("change"),
            *before.columns[1:],
            *after.columns[1:],
        )
    )


def merge_changes(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into a stored assignment and return the result. The merge is idempotent."""
    upserts = changes.filter(col("change") != "removed").selectExpr(
        "external_id", "new_event_id AS event_id", "new_phone AS phone"
    )

    def apply_changes(current_df: DataFrame) -> DataFrame:
        unchanged_df = current_df.join(changes, "external_id", "left_anti")
        return unchanged_df.select(*ASSIGNMENT_COLUMNS).unionByName(upserts)

    return table.update(apply_changes)
