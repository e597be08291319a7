"""Remove people who opted out from stored lists and keep an audit record of the removed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from muster.functions.phones import phone_key
from muster.operators import exclusions
from muster.operators.skew import salted_join
from muster.session import run_concurrently, literal_table, union_all
from muster.storage.lists import ListStore
from muster.storage.scratch import materialize, get_observed_metrics
from muster.storage.snapshots import StoredTable, retry_on_conflict

_COUNT_COLUMNS = ("rows_before", "withdrawn", "rows_after", "already_texted")
SUMMARY_SCHEMA = {"table_name": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
# Metadata key holding the audit record IDs of all withdrawals applied to a list version.
_WITHDRAWALS_KEY = "withdrawals"


def get_excluded_phones(exclusion_rows: DataFrame) -> DataFrame:
    """Return each excluded ``phone`` with the exclusion lists that contain it in ``barred_by``."""
    list_names = array_sort(collect_set("table_name")).alias("barred_by")
    return exclusions.with_phone(exclusion_rows).groupBy("phone").agg(list_names)


def withdraw(lists_table: StoredTable, exclusion_rows: DataFrame) -> DataFrame:
    """Remove unsent rows whose phone is on an exclusion list from a multi-list table.

    ``lists_table`` needs ``table_name``, ``cell`` and ``texted_at``; ``exclusion_rows`` needs the
    first two. Texted rows are retained as history. Rows without a phone key and the exclusion lists
    themselves are also retained. Freed places are not refilled. The operation is idempotent.

    Returns a ``SUMMARY_SCHEMA`` row per list, omitting the exclusion lists. Use
    ``read_withdrawn_rows`` to read the removed rows.
    """
    excluded_phones = materialize(get_excluded_phones(exclusion_rows), "barred")
    exempt_lists = (
        exclusion_rows.select("table_name").distinct().withColumn("_exempt", lit(True))
    )
    exempt_lists = materialize(exempt_lists, "exclusion-lists")

    def flag_excluded(rows: DataFrame) -> DataFrame:
        flagged = with_bars(
            salted_join(rows, exempt_lists, ["table_name"], "left"), excluded_phones
        )
        return flagged.withColumn(
            "barred_by", when(isnull("_exempt"), col("barred_by"))
        )

    return withdraw_excluded_rows(lists_table, flag_excluded).join(
        exempt_lists, "table_name", "left_anti"
    )


def withdraw_from_store(
    store: ListStore, exclusion_lists: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Remove unsent, excluded rows from each published list in ``names`` (default: all).

    Lists are processed independently, with the same rules as ``withdraw``. ``exclusion_lists``
    holds the ``table_name`` of stored, imported or archived lists. A row counts as texted if the
    store's history has a text for the same phone and list name. Unchanged lists are not rewritten.
    Re-export a changed list before sending it.
    """
    excluded_phones = materialize(
        get_excluded_phones(store.cells(exclusion_lists)), "barred"
    )
    names = set(store.names() if names is None else names)
    is_selected = col("table_name").isin(*names)
    names -= {
        name
        for (name,) in exclusion_lists.filter(is_selected)
        .select("table_name")
        .collect()
    }
    sent = exclusions.asks(store.history.past_lists.filter(is_selected)).join(
        excluded_phones, "phone", "semi"
    )
    sent = materialize(sent.withColumnRenamed("asked_at", "texted_at"), "sent")

    def withdraw_from_list(name: str) -> DataFrame:
        texts = sent.filter(col("table_name") == name).drop("table_name")
        flag_excluded = partial(
            with_bars, barred=excluded_phones.join(texts, "phone", "left")
        )
        return withdraw_excluded_rows(store.table(name), flag_excluded, name)

    summaries = run_concurrently(
        store.spark, *(partial(withdraw_from_list, name) for name in sorted(names))
    )
    return union_all([literal_table(store.spark, SUMMARY_SCHEMA), *summaries])


def read_withdrawn_rows(table: StoredTable) -> DataFrame:
    """Read all rows withdrawn from ``table`` since it was pulled, including ``barred_by``."""
    version = table.current()
    template = table.read(version).withColumn(
        "barred_by", lit(None).cast("array<string>")
    )
    paths = [
        _record_path(table, record_id)
        for record_id in version.notes.get(_WITHDRAWALS_KEY, "").split()
    ]
    return (
        table.spark.read.schema(template.schema).parquet(*paths)
        if paths
        else template.limit(0)
    )


def with_bars(
    rows: DataFrame, barred: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join list rows to the exclusions in ``barred`` on phone and the ``within`` columns."""
    keyed_rows = rows.withColumn("_phone", phone_key(col("cell")))
    excluded_phones = barred.withColumnRenamed("phone", "_phone")
    return salted_join(keyed_rows, excluded_phones, ["_phone", *within], "left")


def withdraw_excluded_rows(
    table: StoredTable, judge: Callable[[DataFrame], DataFrame], name: str | None = None
) -> DataFrame:
    """Remove unsent rows for which ``judge`` sets ``barred_by``; return ``SUMMARY_SCHEMA`` rows.

    Pass ``name`` if the table holds a single list. Otherwise it must have a ``table_name`` column.
    """
    extra_columns = {} if name is None else {"table_name": lit(name)}
    attempt = partial(
        _apply_withdrawal, table, lambda rows: judge(rows.withColumns(extra_columns))
    )
    counts_before, remaining = retry_on_conflict(attempt)
    return _build_summary(counts_before, remaining.withColumns(extra_columns), name)


def _apply_withdrawal(
    table: StoredTable, judge: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Run one withdrawal attempt. Return the prior counts per list and the remaining stored rows.

    The audit record is written first but only takes effect once the new version references it, so
    a failure at any point leaves the list intact and its audit trail consistent.
    """
    version = table.current()
    rows = table.read(version)
    is_excluded = col("barred_by").isNotNull()
    should_withdraw = is_excluded & col("texted_at").isNull()
    flagged = judge(rows)
    counts = flagged.groupBy("table_name").agg(
        count("*").alias("rows_before"),
        count_if(should_withdraw).alias("withdrawn"),
        count_if(is_excluded & ~should_withdraw).alias("already_texted"),
    )
    counts = materialize(counts, "withdrawals", withdrawn=F.sum("withdrawn"))
    if not get_observed_metrics(counts)["withdrawn"]:
        return counts, rows

    record_id = uuid4().hex
    withdrawn = flagged.filter(should_withdraw).select(*rows.columns, "barred_by")
    withdrawn.hint("rebalance").write.parquet(_record_path(table, record_id))
    # The join may have sorted the rows by phone, and a list has to be in random order.
    remaining = (
        flagged.filter(~should_withdraw)
        .select(rows.columns)
        .sortWithinPartitions(xxhash64(*rows.columns))
    )
    metadata = {
        **version.notes,
        _WITHDRAWALS_KEY: f"{version.notes.get(_WITHDRAWALS_KEY, '')} {record_id}".strip(),
    }
    return counts, table.write(remaining, metadata, based_on=version.number)


def _build_summary(
    counts_before: DataFrame, remaining: DataFrame, name: str | None = None
) -> DataFrame:
    """Return a summary row per list in ``counts_before``, or for the list ``name`` even if empty."""
    if name is not None:
        name_df = literal_table(
            counts_before.sparkSession, {"table_name": "string"}, [[name]]
        )
        counts_before = name_df.join(counts_before, "table_name", "left")
    counts_after = remaining.groupBy("table_name").agg(count("*").alias("rows_after"))
    return (
        counts_before.join(counts_after, "table_name", "left")
        .fillna(0)
        .select(*SUMMARY_SCHEMA)
    )


def _record_path(table: StoredTable, record_id: str) -> str:
    return f"{table.path}/withdrawn/{record_id}"
