"""Resolve conflicts between open lists that contain the same phone number.

A pull only excludes lists that were already recorded when it started, so concurrent pulls can
select the same people. This module resolves the claims on each phone in pull order. A list that
loses a phone does not block later lists from claiming it.

Only the earliest claim per phone and state is computed, which avoids comparing lists pairwise or
collecting all lists for a phone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from muster.functions.clock import wall_clock
from muster.operators.exclusions import NATIONWIDE, filter_list_rows, with_phone
from muster.operators.skew import find_hot_groups, salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

_CLAIM_KEY = ["table_name", "phone"]


def open_lists(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Materialize the lists pulled by ``as_of`` that have events after that date.

    ``holds`` contains the states with upcoming events, where the list reserves its phones.
    ``heeds`` contains the states checked for conflicts: all of the list's states plus nationwide.
    ``turn`` is the list's priority, ordered by first pull time and then by name.
    """
    is_upcoming = col("event_date") > as_of.date()
    lists = ledger.groupBy("table_name").agg(
        struct(F.min("created_at").alias("pulled_at"), "table_name").alias("turn"),
        collect_set(when(is_upcoming, col("state"))).alias("holds"),
        array_union(collect_set("state"), lit([NATIONWIDE])).alias("heeds"),
        bool_or(is_upcoming).alias("is_open"),
    )
    is_pulled = col("turn.pulled_at") <= wall_clock(as_of)
    return materialize(
        lists.filter(col("is_open") & is_pulled).drop("is_open"), "open-lists"
    )


def double_bookings(list_rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Return each ``table_name`` and ``phone`` reserved by an earlier open list (``kept_by``).

    ``list_rows`` has ``table_name``, ``cell`` and ``is_fixed``; ``lists`` comes from ``open_lists``.
    A list still reserves a phone for which it has a fixed row, such as one already sent, even if
    it is reported here. Cells without a phone key and rows from other lists are ignored. The
    result is materialized.
    """
    conflicts = active = _find_conflicting_claims(list_rows, lists)
    # Each iteration resolves every pending phone in at least one more state, which bounds the loop.
    while True:
        revocable = active.filter("NOT is_fixed")
        pending = materialize(
            _find_outranked_claims(revocable, active), "doubtful-claims"
        )
        if not get_observed_metrics(pending)["rows"]:
            break
        revoked = _find_outranked_claims(
            revocable, active.join(pending, _CLAIM_KEY, "left_anti")
        )
        previous = active
        active = materialize(active.join(revoked, _CLAIM_KEY, "left_anti"), "claims")
        release_materialized(pending, *{previous} - {conflicts})
    double_booked = materialize(
        _find_outranked_claims(conflicts, active), "double-bookings"
    )
    release_materialized(pending, *{active, conflicts})
    return double_booked


def _find_conflicting_claims(list_rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per list and phone, with list metadata, for phones on multiple lists."""
    phone_rows = with_phone(filter_list_rows(list_rows, lists))
    claims = phone_rows.groupBy(_CLAIM_KEY).agg(bool_or("is_fixed").alias("is_fixed"))
    claims = materialize(claims, "claims")
    shared = claims.join(
        claims.groupBy("phone").count().filter("count > 1"), "phone", "left_semi"
    )
    enriched = salted_join(
        shared, lists, ["table_name"], hot=find_hot_groups(claims, ["table_name"])
    )
    conflicts = materialize(enriched, "contested-claims")
    release_materialized(claims)
    return conflicts


def _find_outranked_claims(claims: DataFrame, competing_claims: DataFrame) -> DataFrame:
    """Return the ``claims`` blocked by earlier competing ones, with the earliest as ``kept_by``."""
    earliest_claims = (
        competing_claims.select("phone", "turn", explode("holds").alias("state"))
        .groupBy("phone", "state")
        .agg(F.min("turn").alias("first_turn"))
    )
    return (
        claims.select(*_CLAIM_KEY, "turn", explode("heeds").alias("state"))
        .join(earliest_claims, ["phone", "state"])
        .filter("first_turn < turn")
        .groupBy(_CLAIM_KEY)
        .agg(F.min("first_turn")["table_name"].alias("kept_by"))
    )
