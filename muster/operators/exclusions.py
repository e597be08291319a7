"""Suppress people who are already on another list or have reached the contact frequency cap."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from muster.functions.clock import wall_clock
from muster.functions.phones import missing_key_reason, phone_key
from muster.operators.skew import salted_join
from muster.session import literal_table

# State code used in the ledger for nationwide lists.
NATIONWIDE = "NATL"
# Target maximum number of asks per phone per week.
MAX_WEEKLY_ASKS = 2
WEEK = timedelta(days=7)
_MAX_LITERAL_NAMES = 1_000


def active_lists(
    ledger: DataFrame, shifts: DataFrame, current_list_name: str, as_of: datetime
) -> DataFrame:
    """Find the other lists with upcoming events in the states of ``shifts`` or nationwide.

    A list expires as its last event day begins. Returns ``table_name`` and ``last_event_date``.
    """
    nationwide = literal_table(ledger.sparkSession, {"state": "string"}, [[NATIONWIDE]])
    states = (
        shifts.selectExpr("event_state AS state").unionByName(nationwide).distinct()
    )
    return (
        ledger.filter(
            (col("table_name") != current_list_name)
            & (col("event_date") > as_of.date())
        )
        .join(states, "state", "left_semi")
        .groupBy("table_name")
        .agg(F.max("event_date").alias("last_event_date"))
    )


def filter_list_rows(list_rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Return the ``list_rows`` whose ``table_name`` occurs in ``lists``.

    A small set of names is pushed down as a literal filter so the scan skips all other lists.
    """
    names = lists.select("table_name").distinct()
    collected_names = [row.table_name for row in names.take(_MAX_LITERAL_NAMES + 1)]
    if len(collected_names) <= _MAX_LITERAL_NAMES:
        return list_rows.filter(col("table_name").isin(collected_names))
    return salted_join(list_rows, names, ["table_name"])


def with_phone(list_rows: DataFrame) -> DataFrame:
    """Add the phone key of ``cell`` as ``phone`` and drop rows without one."""
    return list_rows.withColumn("phone", phone_key(col("cell"))).dropna(
        subset=["phone"]
    )


def get_listed_phones(list_rows: DataFrame) -> DataFrame:
    """Return the distinct ``table_name`` and ``phone`` pairs in ``list_rows``."""
    return with_phone(list_rows).select("table_name", "phone").distinct()


def keyless_cells(list_rows: DataFrame) -> DataFrame:
    """Return cells with no phone key to suppress on, with ``reason`` and ``row_count`` per list."""
    reason = missing_key_reason(col("cell")).alias("reason")
    invalid_cells = list_rows.select("table_name", "cell", reason).dropna(
        subset=["reason"]
    )
    return invalid_cells.groupBy(invalid_cells.columns).agg(
        count("*").alias("row_count")
    )


def mark_taken(audience: DataFrame, phones: DataFrame) -> DataFrame:
    """Add ``is_taken`` to a materialized audience, true where the row's phone is in ``phones``."""
    taken_phones = phones.select("phone").distinct().withColumn("is_taken", lit(True))
    return salted_join(audience, taken_phones, ["phone"], "left").fillna(
        False, ["is_taken"]
    )


def without_phones(audience: DataFrame, phones: DataFrame) -> DataFrame:
    """Exclude ``phones`` from a materialized audience. Rows with a null phone are kept."""
    return (
        mark_taken(audience, phones).filter(~col("is_taken")).select(*audience.columns)
    )


def asks(list_rows: DataFrame) -> DataFrame:
    """Return the time of the first text (``asked_at``) for each ``phone`` and list."""
    texted = with_phone(list_rows.filter(col("texted_at").isNotNull()))
    return texted.groupBy("phone", "table_name").agg(
        F.min("texted_at").alias("asked_at")
    )


def recent_asks(list_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Count ``recent_asks`` per ``phone`` in the week up to and including ``as_of``.

    Only lists with a text in that week are aggregated by phone, regardless of history size.
    """

    def is_in_week(timestamp_col: str) -> Column:
        return (col(timestamp_col) > wall_clock(as_of - WEEK)) & (
            col(timestamp_col) <= wall_clock(as_of)
        )

    recent_list_rows = filter_list_rows(
        list_rows, list_rows.filter(is_in_week("texted_at"))
    )
    first_asks = asks(
        recent_list_rows.unionByName(list_rows.filter("table_name IS NULL"))
    )
    return (
        first_asks.filter(is_in_week("asked_at"))
        .groupBy("phone")
        .agg(count("*").alias("recent_asks"))
    )


def apply_ask_cap(
    audience: DataFrame, ask_counts: DataFrame, cap: int = MAX_WEEKLY_ASKS
) -> DataFrame:
    """Filter a materialized audience to rows that can be texted without exceeding ``cap`` asks.

    Shared phones are deduplicated to the lowest id so that each is asked only once.
    Rows without a phone cannot be texted and are dropped.
    """
    eligible = (
        audience.groupBy("phone")
        .agg(F.min("external_id").alias("external_id"))
        .join(ask_counts.filter(col("recent_asks") >= cap), "phone", "left")
        .filter(col("recent_asks").isNull())
    )
    return audience.join(eligible, ["phone", "external_id"], "left_semi")
