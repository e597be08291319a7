"""Reports on list rows: message copy, ledger consistency and contact frequency per phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, hll_union_agg, when

from muster.functions import sketches
from muster.functions.clock import week_start
from muster.operators.exclusions import MAX_WEEKLY_ASKS, asks, with_phone
from muster.operators.skew import first_per_group, salted_join


def copy_review(list_rows: DataFrame) -> DataFrame:
    """Report the recipient count, date range and city count per list and message variant."""
    group_columns = ("table_name", "event_title1", "venue1", "address1", "combo_meal1")
    return list_rows.groupBy(*group_columns).agg(
        count("*").alias("recipients"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        count_distinct("city1").alias("cities"),
    )


def list_preview(list_rows: DataFrame) -> DataFrame:
    """Return the size of each list and one deterministic sample row."""
    preview_columns = (
        "external_id",
        "firstname",
        "cell",
        "event_title1",
        "combo_meal1",
    )
    sizes = list_rows.groupBy("table_name").agg(
        count("*").alias("row_count"), count_distinct("cell").alias("cells")
    )
    samples = first_per_group(
        list_rows.select("table_name", *preview_columns),
        ["table_name"],
        preview_columns,
    )
    return sizes.join(samples, "table_name")


def weekly_ask_saturation(
    list_rows: DataFrame, max_asks: int = MAX_WEEKLY_ASKS
) -> DataFrame:
    """Return the weekly distribution of asks per phone."""
    week_window = Window.partitionBy("week_start")
    return (
        asks(list_rows)
        .groupBy(week_start(col("asked_at")).alias("week_start"), "phone")
        .agg(count("*").alias("asks"))
        .groupBy("week_start", "asks")
        .agg(count("*").alias("phones"))
        .withColumn("share", col("phones") / F.sum("phones").over(week_window))
        .withColumn("over_goal", col("asks") > max_asks)
    )


def weekly_phone_sketches(list_rows: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the number of ``texts`` and an HLL ``sketch`` of phones per event state and week."""
    texts = list_rows.select("ak_event_id", "cell", "texted_at").dropna()
    shift_states = shifts.selectExpr("id AS ak_event_id", "state").dropna()
    return (
        with_phone(salted_join(texts, shift_states, ["ak_event_id"]))
        .groupBy("state", week_start(col("texted_at")).alias("week_start"))
        .agg(
            count("*").alias("texts"),
            sketches.build_hll_sketch("phone").alias("sketch"),
        )
    )


def weekly_reach(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct phones texted from ``weekly_phone_sketches`` alone."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("state").orderBy("week_start")
    )
    return weekly_sketches.withColumn("so_far", cumulative_sketch).select(
        "state",
        "week_start",
        "texts",
        sketches.estimate(col("sketch")).alias("week_phones"),
        sketches.estimate(col("so_far")).alias("phones_to_date"),
    )


def ledger_audit(list_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile each list's rows with its pulls in the ledger and report a ``finding``.

    An ``unrecorded`` list is never excluded automatically. One with ``no_rows`` excludes nobody.
    One that was ``recorded_again`` may stay active on the dates of a pull that it replaced.
    """
    sizes = list_rows.groupBy("table_name").agg(count("*").alias("list_rows"))
    ledger_stats = ledger.groupBy("table_name").agg(
        count_distinct("created_at").alias("pulls"),
        F.max("event_date").alias("last_event_date"),
    )
    finding = (
        when(col("pulls") == 0, "unrecorded")
        .when(col("list_rows") == 0, "no_rows")
        .when(col("pulls") > 1, "recorded_again")
        .otherwise("ok")
    )
    return (
        sizes.join(ledger_stats, "table_name", "full")
        .fillna(0)
        .withColumn("finding", finding)
    )
