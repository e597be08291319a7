"""Tests for keeping exports in sync with stored lists. All people and phones are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from muster import (
    ExportSpec,
    InvalidSetting,
    ListStore,
    NotPublished,
    export_list,
    outdated_exports,
    refresh_exports,
)
from muster.plans import exports
from muster.plans.corrections import Correction, correct
from tests.support import NOW, make_df, rows, make_shift, make_sources

SCHEMA = "cell string, city1 string, ak_event_id string, venue1 string"
INVITATION_ROWS = [
    (f"+1100555010{n}", ("Elm", "Oak")[n % 2], str(n % 2), "hq") for n in range(4)
]
VENUE_CORRECTIONS = [Correction("venue1", "HQ")]


@pytest.fixture
def sources(spark):
    shifts = [make_shift(n, starts_at=datetime(2020, 3, 5 + n, 9)) for n in range(2)]
    return make_sources(spark, shifts=shifts)


@pytest.fixture
def store(spark, tmp_path):
    store = ListStore(spark, str(tmp_path / "store"))
    for name in "ab":
        store.put(name, make_df(spark, SCHEMA, INVITATION_ROWS), NOW)
    return store


def read_exported_rows(export_dir):
    """Return a sorted list of (directory name, cell, venue) for all exported CSV rows."""
    return sorted(
        (file.parent.name, row["cell"], row["venue1"])
        for file in Path(export_dir).rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    )


@pytest.mark.parametrize(
    "by, folders", [("list", 1), ("city", 2), ("day", 2), ("size", 4)]
)
def test_changed_list_is_reexported_with_same_partitioning(
    sources, store, tmp_path, by, folders
):
    spec = ExportSpec(by, cuts=(1,), limit=60, archive=str(tmp_path / "sent"))
    export_list(sources, store, "a", spec)
    before = read_exported_rows(store.exports_root)
    assert (
        len({folder for folder, *_ in before}) == folders
        and outdated_exports(store) == []
    )

    correct(store.table("a"), VENUE_CORRECTIONS)
    assert outdated_exports(store) == list(refresh_exports(sources, store)) == ["a"]
    after = read_exported_rows(store.exports_root)
    assert [folder for folder, *_ in after] == [folder for folder, *_ in before]
    assert sorted(row[1:] for row in after) == [
        (cell, "HQ") for cell, *_ in INVITATION_ROWS
    ]
    assert (
        read_exported_rows(tmp_path / "sent") == before
        and refresh_exports(sources, store) == {}
    )


def test_only_named_lists_are_refreshed(sources, store):
    assert outdated_exports(store) == outdated_exports(store, ["a"]) == []
    for name in "ab":
        export_list(sources, store, name)
        correct(store.table(name), VENUE_CORRECTIONS)
    assert list(refresh_exports(sources, store, ["b"])) == ["b"]
    assert outdated_exports(store) == ["a"]
    with pytest.raises(NotPublished):
        refresh_exports(sources, store, ["mistyped"])


def test_concurrent_update_leaves_export_outdated(sources, store, monkeypatch):
    original_export = exports.export_by_list

    def correct_then_export(*args):
        correct(store.table("a"), VENUE_CORRECTIONS)
        return original_export(*args)

    monkeypatch.setattr(exports, "export_by_list", correct_then_export)
    export_list(sources, store, "a")
    assert outdated_exports(store) == ["a"]


def test_export_without_lineage_is_outdated_but_not_refreshed(sources, store):
    list_df = exports.as_list_rows(store.table("a").read(), "a")
    exports.export_by_city(list_df, store.export_path("a"), ["cell", "venue1"])
    assert refresh_exports(sources, store) == {} and outdated_exports(store) == ["a"]


def test_export_reports_undated_rows_and_rejects_invalid_partitioning(spark, store):
    upload = export_list(
        make_sources(spark, shifts=[make_shift(0)]), store, "a", ExportSpec("day")
    )
    assert upload.rows.count() == 2 and rows(upload.undated) == [("a", 2)]
    store.put("statewide", make_df(spark, "cell string", []), NOW)
    for by in ("city", "day", "colour"):
        with pytest.raises(InvalidSetting):
            export_list(make_sources(spark), store, "statewide", ExportSpec(by))
