"""Tests for removing opt-outs from stored lists. All people and phones are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from muster import ListStore, Pull, PullSpec, withdraw_from_store
from muster.plans.corrections import Correction, correct
from muster.plans.withdrawals import withdraw, read_withdrawn_rows
from muster.storage.snapshots import StoredTable
from tests.support import (
    NOW,
    make_df,
    interrupted,
    meanwhile,
    rows,
    make_sources,
    make_allocation_tables,
)

SCHEMA = "table_name string, cell string, texted_at timestamp_ntz"
BARRED, FREE = "+11005550100", "+11005550101"
OPT_OUTS = [
    ("stop", "1005550100", None),
    ("stop", "n/a", None),
    ("stop2", BARRED, None),
]
RETAINED_ROWS = [
    ("a", None, None),
    ("a", BARRED, NOW),
    ("a", "n/a", None),
    ("c", FREE, None),
]
WITHDRAWN_ROWS = [("a", BARRED, None)] * 60 + [("b", "tel 1005550100", None)]


@pytest.fixture
def lists(either, tmp_path):
    table = StoredTable(either, str(tmp_path))
    table.write(make_df(either, SCHEMA, [*OPT_OUTS, *RETAINED_ROWS, *WITHDRAWN_ROWS]))
    return table


def opt_outs(lists):
    return make_df(lists.spark, SCHEMA, OPT_OUTS)


def test_withdraw_removes_and_records_unsent_rows_idempotently(lists):
    summary_df = withdraw(lists, opt_outs(lists))
    assert rows(summary_df) == [
        ("a", 63, 60, 3, 1),
        ("b", 1, 1, 0, 0),
        ("c", 1, 0, 1, 0),
    ]
    files_before_rerun = set(Path(lists.path).rglob("*"))
    assert rows(withdraw(lists, opt_outs(lists))) == [
        ("a", 3, 0, 3, 1),
        ("c", 1, 0, 1, 0),
    ]
    assert set(Path(lists.path).rglob("*")) == files_before_rerun
    assert rows(lists.read()) == [*RETAINED_ROWS, *OPT_OUTS]
    assert rows(read_withdrawn_rows(lists)) == [
        (*row, ["stop", "stop2"]) for row in WITHDRAWN_ROWS
    ]


@pytest.mark.parametrize("step", ["/withdrawn/", "/v00000002"])
def test_failed_withdrawal_leaves_lists_unchanged_and_no_audit_rows(lists, step):
    before = rows(lists.read())
    with interrupted(at=step):
        withdraw(lists, opt_outs(lists))
    assert rows(lists.read()) == before and read_withdrawn_rows(lists).isEmpty()
    withdraw(lists, opt_outs(lists))
    assert read_withdrawn_rows(lists).count() == len(WITHDRAWN_ROWS)


def test_concurrent_correction_does_not_restore_withdrawn_rows(lists):
    with meanwhile(lambda: withdraw(lists, opt_outs(lists))):
        correct(lists, [Correction.where_containing("cell", "n/a", None)])
    assert lists.read().count() == len(RETAINED_ROWS + OPT_OUTS)
    assert read_withdrawn_rows(lists).count() == len(WITHDRAWN_ROWS)


def test_withdraw_from_store_removes_opt_outs_and_keeps_lists_recorded(spark, tmp_path):
    tables = make_allocation_tables(
        {1: {1: 1}, 2: {1: 1}, 3: {1: 1}, 4: {2: 1}}, {1: 9, 2: 9}
    )
    tables["past_lists"] = [
        {"table_name": "DNT", "cell": "1005550001"},
        {"table_name": "DNT", "cell": "1005550002"},
        {"table_name": "list1", "cell": "+11005550002", "texted_at": NOW},
        {"table_name": "older", "cell": "+11005550001", "texted_at": NOW},
    ]
    sources = make_sources(spark, **tables)
    store = ListStore(spark, str(tmp_path), sources)
    for n in (1, 2):
        Pull(
            sources, store, PullSpec(f"list{n}", NOW, filters={"ak_id_in": n})
        ).publish()
    store.put("DNT_staff", make_df(spark, "cell string", [("+11005550003",)]), NOW)
    store.put("empty", make_df(spark, "cell string", []), NOW)

    first_summary_df = withdraw_from_store(store, store.named_lists(["DNT"]), ["list1"])
    assert rows(first_summary_df) == [("list1", 3, 1, 2, 1)]
    second_summary_df = withdraw_from_store(
        store, store.known_lists(col("table_name").contains("DNT"))
    )
    assert rows(second_summary_df) == [
        ("empty", 0, 0, 0, 0),
        ("list1", 2, 1, 1, 1),
        ("list2", 1, 0, 1, 0),
    ]

    audit_rows = rows(
        read_withdrawn_rows(store.table("list1")), "external_id", "barred_by"
    )
    assert audit_rows == [("ak_1", ["DNT"]), ("ak_3", ["DNT_staff"])]
    assert rows(store.table("list1").read(), "external_id") == [("ak_2",)]
    assert store.is_recorded("list1") and store.table("list2").number() == 1
