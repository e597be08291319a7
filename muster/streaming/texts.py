"""Tables maintained incrementally from the stream of published and texted list rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    desc_nulls_first,
    explode,
    expr,
    hour,
    inline,
    lit,
    minute,
    pmod,
    second,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from muster.functions import ids
from muster.functions.clock import hours_interval
from muster.functions.support import is_scored
from muster.operators import exclusions
from muster.operators.skew import (
    SALT,
    group_window,
    find_hot_groups,
    is_in_groups,
    get_shuffle_partitions,
    salted_join,
)
from muster.storage.changelog import DELETED_COLUMN, ChangeLog
from muster.storage.sliced import DatePartitioning
from muster.streaming.job import StagingFolder, StreamJob, foreach_update_batch

# Maximum number of days after a text for an answer to count as a follow-up.
FOLLOW_UP_DAYS = 2


def maintain_suppression(
    list_rows: DataFrame, ledger: DataFrame, path: str, as_of: datetime
) -> StreamJob:
    """Maintain the suppression end date for each phone and state.

    ``active`` is evaluated against ``as_of`` at read time. The ``keyless_cells`` report
    lists the cells that do not suppress anyone.
    """
    spark = list_rows.sparkSession
    end_dates = (
        ledger.dropna(subset=["state", "event_date"])
        .groupBy("table_name", "state")
        .agg(F.max("event_date").alias("taken_until"))
    )
    latest_first = struct(
        (-unix_date("taken_until")).alias("age"), "table_name", "taken_until"
    )
    # One list can make up a third of a batch, so salt the join to spread its rows across tasks.
    num_salts = get_shuffle_partitions(spark)
    end_dates = end_dates.withColumn(
        SALT, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    suppressions = (
        exclusions.with_phone(list_rows)
        .withColumn(SALT, pmod(F.hash("phone", "external_id"), num_salts))
        .join(end_dates, ["table_name", SALT])
        .groupBy("phone", "state")
        .agg(F.min(latest_first).alias("claim"))
        .select("phone", "state", "claim.taken_until", "claim.table_name")
    )
    keyless = exclusions.keyless_cells(list_rows)
    suppression_log = ChangeLog(
        spark, f"{path}/phones", dict(suppressions.dtypes), ["phone", "state"]
    )
    keyless_log = ChangeLog(
        spark, f"{path}/keyless", dict(keyless.dtypes), ["table_name", "cell"]
    )
    return StreamJob(
        spark,
        path,
        {
            "phones": foreach_update_batch(suppressions, suppression_log.apply),
            "keyless": foreach_update_batch(keyless, keyless_log.apply),
        },
        lambda: suppression_log.read().withColumn(
            "active", col("taken_until") > as_of.date()
        ),
        {"keyless_cells": keyless_log.read},
    )


def alert_on_ask_cap(
    list_rows: DataFrame, path: str, cap: int = exclusions.MAX_WEEKLY_ASKS
) -> StreamJob:
    """Maintain an alert for each ask that puts its phone over ``cap`` asks within seven days.

    The first query aggregates to the earliest timestamp per phone and list, so even a placeholder
    phone emits few rows. The second stores those timestamps per phone in the state store. Late data
    can move an ask earlier, so the alerts for every phone in a batch are recomputed from its state,
    and those that no longer apply are deleted. Updates never read a stored table.
    """
    spark = list_rows.sparkSession
    key_columns = ["phone", "table_name"]
    changed_asks = exclusions.asks(list_rows)
    schema = dict(changed_asks.dtypes)
    staging = StagingFolder(spark, f"{path}/asks", schema)
    alert_log = ChangeLog(
        spark, f"{path}/alerts", {**schema, "asks_in_week": "bigint"}, key_columns
    )
    candidate_phones = (
        staging.arrivals.groupBy("phone")
        .agg(collect_set(struct("table_name", "asked_at")).alias("times"))
        .withColumn("lists", size(array_distinct("times.table_name")))
        .filter(col("lists") > cap)
    )
    # A phone has at most one ask per list. The window frame spans seven days minus one microsecond.
    asks_in_week = expr(
        "count(*) OVER (PARTITION BY phone ORDER BY asked_at RANGE BETWEEN "
        "INTERVAL '6 23:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW)"
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # An alert can only become invalid when an ask's timestamp changes.
        has_moved = (size("times") > col("lists")).alias("has_moved")
        changes = (
            batch_df.select("phone", has_moved, inline("times"))
            .groupBy(*key_columns, "has_moved")
            .agg(F.min("asked_at").alias("asked_at"))
            .withColumn("asks_in_week", asks_in_week)
            .withColumn(DELETED_COLUMN, col("asks_in_week") <= cap)
            .filter(~col(DELETED_COLUMN) | col("has_moved"))
        )
        alert_log.apply(changes, batch_id)

    writers = {
        "asks": foreach_update_batch(
            changed_asks, lambda batch_df, _: staging.send(batch_df)
        ),
        "phones": foreach_update_batch(candidate_phones, update_alerts),
    }
    return StreamJob(spark, path, writers, alert_log.read, chained=True)


def track_follow_ups(list_rows: DataFrame, contacts: DataFrame, path: str) -> StreamJob:
    """Track the first support answer received within two days after each sent text.

    Both streams are written to one timeline. Each batch recomputes matches for the affected people
    and dates, so either side may arrive first, and a late-arriving earlier answer replaces a match.
    """
    spark = list_rows.sparkSession
    texts = list_rows.selectExpr(
        "external_id", "texted_at AS at", "table_name"
    ).dropna()
    answers = contacts.filter(is_scored()).select(
        ids.contact_owner_id().alias("external_id"),
        col("contacted_at").alias("at"),
        "contact_id",
        "support_int",
    )
    events = texts.unionByName(answers.dropna(), allowMissingColumns=True)
    partitioning = DatePartitioning("at")
    timeline_log = ChangeLog(
        spark, f"{path}/timeline", dict(events.dtypes), slicing=partitioning
    )
    match_log = ChangeLog(
        spark,
        f"{path}/matches",
        dict(match_first_answers(timeline_log.read(slots=())).dtypes),
        ["table_name", "external_id", "texted_at"],
    )

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        new_events = timeline_log.apply(batch_df.distinct(), batch_id)
        day_offsets = range(-FOLLOW_UP_DAYS, FOLLOW_UP_DAYS + 1)
        days = {
            day + offset
            for day in partitioning.slots_of(new_events)
            for offset in day_offsets
        }
        person_ids = new_events.select("external_id").distinct()
        # Only evaluate a text if every date partition in its follow-up window was read.
        covered_days = [
            day for day in days if days.issuperset(range(day, day + FOLLOW_UP_DAYS + 1))
        ]
        has_full_window = unix_date(col("texted_at").cast("date")).isin(covered_days)
        match_log.apply(
            match_first_answers(timeline_log.read(slots=days), person_ids).filter(
                has_full_window
            ),
            batch_id,
        )

    return StreamJob(
        spark,
        path,
        {"matches": foreach_update_batch(events, update_matches)},
        match_log.read,
    )


def match_first_answers(
    timeline: DataFrame, person_ids: DataFrame | None = None
) -> DataFrame:
    """As-of join each text in ``timeline`` to the person's next answer in the follow-up window.

    To avoid a pairwise join, each person's rows are shuffled once and scanned latest first. Hot keys
    with too many rows for one task are handled separately. If given, ``person_ids`` is a DataFrame
    of distinct ``external_id`` values that restricts the result to those people.
    """
    join_keys = ["external_id"]
    hot_groups = find_hot_groups(timeline, join_keys)
    is_hot = is_in_groups(join_keys, hot_groups) if hot_groups else lit(False)
    regular_events = timeline.filter(~is_hot)
    hot_events = timeline.filter(is_hot)
    if person_ids is not None:
        regular_events = regular_events.join(person_ids, join_keys, "left_semi")
        hot_events = salted_join(
            hot_events, person_ids.filter(is_hot), join_keys, hot=hot_groups
        )
    texts = _next_answers(regular_events)
    if hot_groups:
        texts = texts.unionByName(_next_answers_by_period(hot_events))
    return texts.select(
        "table_name",
        "external_id",
        col("at").alias("texted_at"),
        "answer.contact_id",
        "answer.contacted_at",
        "answer.support_int",
    )


def _current_row_answer() -> Column:
    answer = struct(col("at").alias("contacted_at"), "contact_id", "support_int")
    return when(col("table_name").isNull(), answer)


def _is_within_follow_up_window() -> Column:
    return col("answer.contacted_at") <= col("at") + hours_interval(24 * FOLLOW_UP_DAYS)


def _next_answers(timeline: DataFrame) -> DataFrame:
    """Return the distinct texts whose next ``answer`` falls within the follow-up window."""
    # An answer with the same timestamp as a text sorts after it, so it is outside that text's frame.
    sort_order = [desc("at"), asc_nulls_last("table_name")]
    window = (
        group_window(["external_id"])
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_answer = F.min(_current_row_answer()).over(window).alias("answer")
    events = timeline.select("table_name", "external_id", "at", next_answer)
    return events.filter(
        col("table_name").isNotNull() & _is_within_follow_up_window()
    ).distinct()


def _next_answers_by_period(timeline: DataFrame) -> DataFrame:
    """Return the same result as ``_next_answers``, scaling to any number of rows per person.

    The next answer is resolved by day, then by second, then by exact timestamp, with each level
    passing its result to the next. A window partition has one row per period, so its size is
    bounded even for an account shared by thousands of people.
    """
    events = timeline.select(
        "external_id",
        col("at").cast("date").alias("day"),
        (hour("at") * 3600 + minute("at") * 60 + second("at")).alias("second"),
        "at",
        "table_name",
        _current_row_answer().alias("answer"),
    )
    partition_keys = ["external_id"]
    text_periods = None
    for period in ("day", "second", "at"):
        periods = events.groupBy(*partition_keys, period).agg(
            F.min("answer").alias("answer"), collect_set("table_name").alias("lists")
        )
        if text_periods is not None:
            periods = periods.unionByName(
                text_periods.drop("lists"), allowMissingColumns=True
            )
        # The answer from the parent level has a null period, so it sorts as the latest.
        latest_first = group_window(partition_keys).orderBy(desc_nulls_first(period))
        next_answer = F.min("answer").over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        text_periods = periods.withColumn("answer", next_answer).filter(
            size("lists") > 0
        )
        partition_keys = [*partition_keys, period]

    table_name = explode("lists").alias("table_name")
    return text_periods.filter(_is_within_follow_up_window()).select(
        table_name, "external_id", "at", "answer"
    )
