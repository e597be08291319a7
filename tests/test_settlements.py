"""Tests for double bookings against a pure-Python reference. All phones are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from muster import ListStore, Pull, PullSpec, Settlement, approve, prepare
from muster.operators.bookings import double_bookings, open_lists
from muster.plans.settlements import settle
from muster.plans.withdrawals import read_withdrawn_rows
from muster.sources.schemas import TABLE_SCHEMAS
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

AHEAD, HOUR = date(2020, 3, 5), timedelta(hours=1)
PHONE, CELL = 1005550100, "+11005550100"


def collect_double_bookings(spark, list_rows, ledger):
    lists_df = make_df(
        spark, "table_name string, cell string, is_fixed boolean", list_rows
    )
    return rows(
        double_bookings(
            lists_df, open_lists(make_df(spark, TABLE_SCHEMAS["ledger"], ledger), NOW)
        )
    )


def reference_double_bookings(list_rows, ledger):
    entries = defaultdict(list)
    owners = defaultdict(list)
    conflicts = []
    for _, name, state, created_at, event_date in ledger:
        entries[name].append(
            (created_at, state, event_date and event_date > NOW.date())
        )
    for pulled_at, name in sorted(
        (min(e[0] for e in group), name) for name, group in entries.items()
    ):
        active_states = {
            state for _, state, is_upcoming in entries[name] if is_upcoming
        }
        exclusion_states = {state for _, state, _ in entries[name] if state} | {"NATL"}
        if pulled_at > NOW or not active_states:
            continue
        for cell in {cell for list_name, cell, _ in list_rows if list_name == name}:
            prior_owners = [
                other for other, states in owners[cell] if states & exclusion_states
            ]
            if prior_owners:
                conflicts.append((name, int(cell), prior_owners[0]))
            if not prior_owners or (name, cell, True) in list_rows:
                owners[cell].append((name, active_states))
    return sorted(conflicts)


def test_double_bookings_match_sequential_reference(either):
    rng = random.Random(3)
    names = [f"list{n}" for n in range(30)]
    states = [*"ABCDEFGH" * 3, "NATL", None]
    dates = [AHEAD] * 4 + [NOW.date(), None]
    ledger = [
        (
            1,
            name,
            rng.choice(states),
            NOW - rng.randrange(-2, 6) * HOUR,
            rng.choice(dates),
        )
        for name in rng.choices(names, k=70)
    ]
    list_rows = [(name, str(PHONE), False) for name in names * 5] + [
        (name, str(PHONE + rng.randrange(150)), rng.random() < 0.15)
        for name in rng.choices(names + names[:1] * 15, k=1200)
    ]
    expected = reference_double_bookings(list_rows, ledger)
    invalid_rows = [(name, cell, False) for name in names for cell in (None, "n/a")]
    assert (
        len(expected) > 100
        and collect_double_bookings(either, list_rows + invalid_rows, ledger)
        == expected
    )


@pytest.mark.parametrize("is_sent", [False, True])
def test_double_booked_row_blocks_later_lists_only_if_sent(spark, is_sent):
    states = {"a": "A", "b": "AB", "c": "BC", "d": "CD"}
    ledger = [(1, name, state, NOW, AHEAD) for name in states for state in states[name]]
    actual = collect_double_bookings(
        spark, [(name, CELL, is_sent and name == "b") for name in states], ledger
    )
    assert actual == [
        ("b", PHONE, "a"),
        ("c", PHONE, "b") if is_sent else ("d", PHONE, "c"),
    ]


def test_settle_removes_only_unsent_rows_and_is_idempotent(spark, tmp_path):
    retained = [
        ("a", CELL, None),
        ("b", None, None),
        ("b", CELL, NOW),
        ("unrecorded", CELL, None),
    ]
    table = StoredTable(spark, str(tmp_path))
    schema = "table_name string, cell string, texted_at timestamp_ntz"
    table.write(make_df(spark, schema, [*retained, *[("b", CELL, None)] * 2]))
    ledger_df = make_df(
        spark, TABLE_SCHEMAS["ledger"], [(1, name, "BR", NOW, AHEAD) for name in "ab"]
    )
    unchanged = [("a", 1, 0, 1, 0), ("unrecorded", 1, 0, 1, 0)]
    assert rows(settle(table, ledger_df, NOW)) == sorted(
        [*unchanged, ("b", 4, 2, 2, 1)]
    )
    assert rows(settle(table, ledger_df, NOW)) == sorted(
        [*unchanged, ("b", 2, 0, 2, 1)]
    )
    assert rows(table.read()) == retained and table.number() == 2
    assert rows(read_withdrawn_rows(table)) == [("b", CELL, None, ["a"])] * 2


def test_settlement_deduplicates_recipients_across_concurrent_pulls(spark, tmp_path):
    sources = make_sources(
        spark,
        **make_allocation_tables({1: {1: 1}, 2: {1: 1, 2: 1}, 3: {2: 1}}, {1: 9, 2: 9}),
    )
    store = ListStore(spark, str(tmp_path))
    early_pull = Pull(
        sources, store, PullSpec("early", NOW - HOUR, filters={"ak_id_in": 1})
    )
    prepare(Pull(sources, store, PullSpec("draft", NOW, filters={"ak_id_in": 2})))
    with meanwhile(lambda: approve(store, "draft"), at="/lists/early/"):
        early_pull.publish()
    assert rows(early_pull.missed_lists()) == [("draft",)]
    unfiltered_pull = Pull(
        sources, store, PullSpec("everyone", NOW, exclude_active=False)
    )
    unfiltered_pull.publish()
    assert unfiltered_pull.missed_lists().isEmpty()

    assert rows(Settlement(store, NOW).apply()) == [("draft", 2, 1, 1, 0)]
    people = {
        name: rows(store.table(name).read(), "external_id") for name in store.names()
    }
    assert (
        people["early"] + people["draft"] == people["everyone"]
        and len(people["early"]) == 2
    )
    assert store.is_recorded("draft") and Settlement(store, NOW).apply().isEmpty()


def test_settlement_honors_archived_lists_and_recovers_from_interruption(
    spark, tmp_path
):
    texted_cell = "+11005550101"
    archived = [{"table_name": "old", "cell": cell} for cell in (CELL, texted_cell)]
    history = make_sources(
        spark,
        past_lists=[
            *archived,
            {"table_name": "new", "cell": texted_cell, "texted_at": NOW},
        ],
        ledger=[(1, "old", "NATL", NOW - HOUR, AHEAD)],
    )
    store = ListStore(spark, str(tmp_path), history)
    store.put(
        "new",
        make_df(spark, "cell string", [(CELL,), (texted_cell,)]),
        NOW,
        gives_way=True,
    )
    entries_df = make_df(
        spark, "job_id bigint, state string, event_date date", [(2, "BR", AHEAD)]
    )
    store.record("new", entries_df, NOW)

    settlement = Settlement(store, NOW)
    assert rows(settlement.report()) == [("new", "old", 2, 1)]
    with interrupted(at="/v00000002"):
        settlement.apply()
    assert store.table("new").read().count() == 2
    assert rows(Settlement(store, NOW).apply()) == [("new", 2, 1, 1, 1)]
    assert rows(read_withdrawn_rows(store.table("new"))) == [(CELL, ["old"])]
