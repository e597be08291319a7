"""Deduplicate phones across lists before sending by removing them from the later lists."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count

from muster.operators.bookings import double_bookings, open_lists
from muster.operators.exclusions import asks
from muster.plans.withdrawals import SUMMARY_SCHEMA, with_bars, withdraw_excluded_rows
from muster.session import run_concurrently, literal_table, union_all
from muster.storage.lists import ListStore
from muster.storage.scratch import materialize
from muster.storage.snapshots import StoredTable


def settle(lists_table: StoredTable, ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Remove unsent rows from a multi-list table if an earlier open list retains their phone.

    ``lists_table`` has ``table_name``, ``cell`` and ``texted_at``. Sent rows are kept, and freed
    slots are not refilled. Returns a summary of every list (``SUMMARY_SCHEMA``); use
    ``read_withdrawn_rows`` to see the removed rows. The operation is idempotent.
    """
    rows = lists_table.read().withColumn("is_fixed", col("texted_at").isNotNull())
    exclusions = _as_exclusions(double_bookings(rows, open_lists(ledger, as_of)))
    return withdraw_excluded_rows(
        lists_table, partial(with_bars, barred=exclusions, within=["table_name"])
    )


class Settlement:
    """Find, report and resolve the double bookings in a store at ``as_of``.

    Archived lists retain phones just as stored lists do. Phones are only removed from lists pulled
    with ``exclude_active``, so a statewide message still reaches everyone. A row counts as texted
    if the store's history contains a text with the same phone and list name.

    Attributes:
        bookings: Each ``table_name`` and ``phone`` to remove, the list that retains the phone
            (``kept_by``), and ``texted_at`` if the text was already sent.
    """

    def __init__(self, store: ListStore, as_of: datetime):
        self._store = store
        lists = open_lists(store.ledger(), as_of)
        is_removable = col("table_name").isin(
            list(filter(store.gives_way, store.own_names(lists)))
        )
        sent_rows = store.history.past_lists.filter(
            is_removable & col("texted_at").isNotNull()
        )
        list_rows = store.cells(lists).withColumn("is_fixed", ~is_removable)
        rows = list_rows.unionByName(
            sent_rows.selectExpr("table_name", "cell", "true AS is_fixed")
        )
        conflicts = double_bookings(rows, lists).filter(is_removable)
        with_send_times = conflicts.join(
            asks(sent_rows), ["table_name", "phone"], "left"
        )
        self.bookings = materialize(
            with_send_times.withColumnRenamed("asked_at", "texted_at"), "bookings"
        )

    def report(self) -> DataFrame:
        """Count double-booked ``phones``, and those already texted, per list and ``kept_by``."""
        return self.bookings.groupBy("table_name", "kept_by").agg(
            count("*").alias("phones"), count("texted_at").alias("already_texted")
        )

    def apply(self) -> DataFrame:
        """Withdraw unsent rows and return a summary (``SUMMARY_SCHEMA``) per list in ``bookings``.

        Each list is updated atomically, so a new settlement can complete an interrupted one.
        """
        spark = self._store.spark
        names = sorted(
            name for (name,) in self.bookings.select("table_name").distinct().collect()
        )
        summaries = run_concurrently(
            spark, *(partial(self._clean, name) for name in names)
        )
        return union_all([literal_table(spark, SUMMARY_SCHEMA), *summaries])

    def _clean(self, name: str) -> DataFrame:
        exclusions = _as_exclusions(
            self.bookings.filter(col("table_name") == name).drop("table_name")
        )
        return withdraw_excluded_rows(
            self._store.table(name), partial(with_bars, barred=exclusions), name
        )


def _as_exclusions(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("barred_by", array("kept_by")).drop("kept_by")
