"""Tests for preparing, reviewing and approving a pull. All people and phones are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from muster import (
    Draft,
    EmptyPull,
    ListReplaced,
    ListStore,
    NotPublished,
    Pull,
    PullSpec,
    Sources,
    approve,
    prepare,
    release_scratch,
)
from muster.plans.corrections import Correction, correct
from muster.plans.drafts import REVIEW_SHEET
from tests.support import (
    NOW,
    interrupted,
    rows,
    make_shift,
    make_allocation_tables,
    write_tables,
)

COUNT_COLUMNS = ("event_id", "request_id", "candidates", "assigned", "listed")


@pytest.fixture
def tables():
    """Shift 1 is requested twice, 2 is full, 3 has no candidates and 4 is in an unknown state."""
    inputs = make_allocation_tables(
        {1: {1: 1, 2: 1}, 2: {1: 2}, 3: {4: 1}, 4: {1: 3}}, {1: 9, 2: 0, 3: 9, 4: 9}
    )
    inputs["shifts"][3] = make_shift(4, state="??")
    inputs["job_requests"].append({**inputs["job_requests"][0], "request_id": 9})
    inputs["past_lists"] = [{"table_name": "staff", "cell": "1005550004"}]
    return inputs


@pytest.fixture
def store(spark, tmp_path):
    """Open the store without sources, as an approver would."""
    return ListStore(spark, str(tmp_path / "store"))


@pytest.fixture
def pull(spark, tables, store, tmp_path):
    def build(name="week", **settings):
        sources = Sources.from_folder(spark, write_tables(tmp_path / "data", **tables))
        spec = PullSpec(name, NOW, exclusions=["staff"], **settings)
        return Pull(sources, ListStore(spark, store.root, sources), spec)

    return build


def list_store_folders(store):
    return {folder.name for folder in Path(store.root).iterdir()}


def test_approve_publishes_reviewed_snapshot_after_sources_change(
    spark, pull, store, tmp_path
):
    prepared = pull()
    draft = prepare(prepared)
    expected = rows(prepared.rows)
    assert rows(draft.report(REVIEW_SHEET), *COUNT_COLUMNS) == [
        (1, 1, 2, 2, 2),
        (1, 9, 0, 0, 0),
        (2, 2, 1, 0, 0),
        (3, 3, 0, 0, 0),
        (4, 4, 1, 1, 0),
    ]
    assert rows(draft.report("excluded_lists")) == [("staff", "named")]
    assert (
        list_store_folders(store) == {"drafts", "reports"} and not draft.is_approved()
    )

    write_tables(tmp_path / "data")
    release_scratch(spark)
    assert rows(approve(store, "week")) == expected and draft.is_approved()
    assert rows(store.ledger()) == [
        (7, "week", state, NOW, date(2020, 3, 5)) for state in ("??", "BR")
    ]
    assert rows(store.report("week", "coverage").read()) == rows(
        draft.report("coverage")
    )


def test_approve_resumes_after_crash_and_is_idempotent(pull, store):
    prepare(pull())
    with interrupted(at="/ledger/"):
        approve(store, "week")
    assert store.names() == ["week"] and not store.is_recorded("week")
    approve(store, "week")
    assert store.is_recorded("week") and store.table("week").number() == 1

    correct(store.table("week"), [Correction("venue1", "the Annex")])
    files = set(Path(store.root).rglob("*"))
    assert rows(approve(store, "week"), "venue1") == [("the Annex",)] * 2
    assert set(Path(store.root).rglob("*")) == files


def test_stale_approval_cannot_restore_replaced_list_or_draft(pull, store):
    with pytest.raises(NotPublished):
        approve(store, "week")
    stale_draft = prepare(pull())
    latest_draft = prepare(pull())
    with pytest.raises(ListReplaced):
        approve(store, "week", stale_draft.id)
    approve(store, "week", latest_draft.id)
    pull(rules={"radius": 1}).publish()
    with pytest.raises(ListReplaced):
        approve(store, "week")
    assert rows(store.table("week").read(), "external_id") == [("ak_1",)]


@pytest.mark.parametrize("selected, reason", [([3], "nobody"), ([], "no shift")])
def test_empty_pull_reports_shifts_and_invalidates_previous_draft(
    pull, store, selected, reason
):
    prepare(pull())
    draft = prepare(pull(filters={"ak_id_in": [*selected, 99]}))
    assert rows(draft.report(REVIEW_SHEET), *COUNT_COLUMNS) == [
        (n, n, 0, 0, 0) for n in selected
    ]
    with pytest.raises(EmptyPull, match=reason):
        approve(store, "week")
    assert list_store_folders(store) == {"drafts", "reports"}


def test_selected_shifts_are_written_before_matching(pull, store):
    with interrupted(at="/homes"):
        prepare(pull(variant="adhoc", job_id=1))
    selected = store.report("week", "selected_shifts").read()
    assert rows(selected, "event_title", "combo") == [
        (f"Shift {n}!", None) for n in (1, 2, 3, 4)
    ]


def test_reports_overlap_with_list_published_while_draft_is_pending(pull, store):
    assert prepare(pull()).overlaps().isEmpty()
    pull("urgent", rules={"radius": 1}).publish()
    assert rows(Draft(store, "week").overlaps()) == [("urgent", 1)]
