"""End-to-end tests for CLI workflows. All people and phones are synthetic."""

import csv
import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from muster.cli import main
from muster.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    NOW,
    arrow_table,
    meanwhile,
    make_allocation_tables,
    write_json,
    write_tables,
)

AS_OF = ("--as-of", "2020-02-24 12:00")


@pytest.fixture
def data(spark, tmp_path):
    tables = make_allocation_tables(
        {1: {1: 1, 2: 5}, 2: {1: 2, 2: 5}, 3: {2: 5}}, {1: 2, 2: 5}
    )
    return "--data", write_tables(tmp_path / "data", **tables)


@pytest.fixture
def store(tmp_path):
    return "--store", str(tmp_path / "store")


@pytest.fixture
def muster(capsys):
    def run(*args, status=0):
        assert main(args) == status
        return "".join(capsys.readouterr())

    return run


def test_import_pull_review_correct_and_export(muster, data, store, tmp_path):
    (tmp_path / "staff.csv").write_text("table_name,cell\nstaff,1005550002\n")
    muster("import-exclusions", str(tmp_path / "staff.csv"), *store)
    spec = write_json(tmp_path / "pull.json", {"name": "week", "exclusions": ["staff"]})

    assert "Request 2" in muster("requests", "7", *data)
    assert "Request 2" not in muster("requests", "8", *data)
    assert "Coverage" in muster("pull", spec, *data, *store, *AS_OF, "--dry-run")
    assert len(pq.read_table(tmp_path / "store/reports/week/dry_run/coverage")) == 2
    assert "nothing has been published" in muster(
        "review", "week", *data, *store, status=1
    )
    assert "with 2 rows" in muster("pull", spec, *data, *store, *AS_OF)

    venue_args = (
        "--set",
        "venue1",
        "the Annex",
        "--containing",
        "LIB",
        "--rebuild-sentence",
    )
    muster("correct", "week", *store, *venue_args)
    title_args = (
        "--set",
        "event_title1",
        "Calling Night",
        "--containing",
        "phone",
        "--within",
    )
    assert "unknown columns" in muster(
        "correct", "week", *store, *title_args, "kind", status=1
    )
    muster("correct", "week", *store, *title_args, "event_category1")
    review = muster("review", "week", *data, *store)
    assert (
        "We'll meet at the Annex at 1 Elm St." in review and "Calling Night" in review
    )

    folders = {
        "list": "list=week",
        "city": "city=Elm Falls",
        "day": "batch=1",
        "size": "part=1",
    }
    for split, folder in folders.items():
        muster("export", "week", "--by", split, *data, *store)
        files = list(max((tmp_path / "store/exports/week").iterdir()).rglob("*.csv"))
        exported = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert {file.parent.name for file in files} == {folder}
        assert sorted(row["cell"] for row in exported) == [
            "+11005550001",
            "+11005550003",
        ]
        assert len(exported[0]) == 21


def test_hold_approve_and_withdraw(muster, data, store, tmp_path):
    spec = write_json(tmp_path / "pull.json", {"name": "week"})
    output = muster("pull", spec, *data, *store, *AS_OF, "--hold")
    assert (
        output.index("Selected shifts")
        < output.index("Coverage")
        < output.index("get nobody")
    )
    assert "week" not in muster("ledger", *store)
    assert "newest draft" in muster(
        "approve", "week", *store, "--draft", "other", status=1
    )
    assert "with 3 rows" in muster(*re.search("muster (approve .*)", output)[1].split())
    assert "week" in muster("ledger", *store)

    export_args = ("export", "week", *data, *store, "--archive", str(tmp_path / "sent"))
    muster(*export_args)
    (tmp_path / "stop.csv").write_text(
        "table_name,cell\nSTOP_1,1005550002\nSTOP_1,n/a\n"
    )
    muster("import-exclusions", str(tmp_path / "stop.csv"), *store)
    assert "unknown" in muster(
        "withdraw", *data, *store, "--exclusions", "STOP", status=1
    )
    assert "too_short" in muster("withdraw", *data, *store, "--containing", "STOP")
    muster(*export_args)
    for folder, is_listed in (("sent", True), ("store", False)):
        contents = [file.read_text() for file in (tmp_path / folder).rglob("*.csv")]
        assert contents and ("+11005550002" in "".join(contents)) == is_listed


def test_concurrent_pull_overlap_is_detected_resolved_and_reexported(
    muster, data, store, tmp_path
):
    def pull(name, request_id):
        settings = {"name": name, "filters": {"req_id_in": request_id}}
        spec = write_json(tmp_path / f"{name}.json", settings)
        return muster("pull", spec, *data, *store, *AS_OF)

    def pull_and_export():
        # Skip cleanup, since a separate process would have its own scratch tables.
        with patch("muster.cli.release_scratch"):
            assert "Warning" not in pull("b", 2) + muster("export", "b", *data, *store)

    with meanwhile(pull_and_export, at="/lists/a/"):
        assert "muster settle" in pull("a", 1)
    assert "Warning" not in muster("settle", *data, *store, *AS_OF, "--dry-run")
    assert "'muster refresh' before sending b." in muster(
        "settle", *data, *store, *AS_OF
    )
    assert "Outdated exports: b." in muster("refresh", *data, *store, "--dry-run")
    assert "Outdated exports: none." in muster("refresh", *data, *store)
    contents = [
        file.read_text() for file in (tmp_path / "store/exports").rglob("*.csv")
    ]
    assert re.findall(r"\+1\d+", "".join(contents)) == ["+11005550003"]


def test_empty_pull_reports_selected_shifts_before_failing(
    muster, data, store, tmp_path
):
    settings = {"name": "far", "filters": {"ak_id_in": 2}, "rules": {"radius": 1}}
    output = muster(
        "pull", write_json(tmp_path / "far.json", settings), *data, *store, status=1
    )
    assert "Request 2" in output and "nobody is in range" in output
    assert len(pq.read_table(tmp_path / "store/reports/far/selected_shifts")) == 1


def test_cascade_and_statewide(muster, data, store, tmp_path):
    pulls = [{"name": f"request{n}", "filters": {"req_id_in": n}} for n in (2, 1)]
    specs = write_json(tmp_path / "cascade.json", pulls)
    assert "Published request2." in muster("cascade", specs, *data, *store, *AS_OF)

    message = {
        "link": "/go",
        "day": "Tuesday",
        "time": "7:00 AM",
        "event_date": 20200303,
    }
    settings = {"name": "all", "states": "BR", "job_id": 1, **message}
    spec = write_json(tmp_path / "all.json", settings)
    assert "with 3 rows" in muster("statewide", spec, *data, *store)


def test_reports_clear_messages_for_bad_input(muster, data, store, tmp_path):
    spec = write_json(
        tmp_path / "pull.json", {"name": "week", "filters": {"state": "BR"}}
    )
    assert "unknown ['state']" in muster("pull", spec, *data, *store, status=1)
    schedule = write_json(
        tmp_path / "days.json", {"label": "idle", "pull_times": ["2020-02-24"]}
    )
    assert "Published nothing." in muster("schedule", schedule, *data, *store)
    assert "cannot read" in muster("pull", "absent.json", *data, *store, status=1)


def test_jobs_and_streams(muster, data, tmp_path):
    output_args = "--output", str(tmp_path / "out")
    assert "coverage_report" in muster("jobs")
    assert "Thursday, Mar 5" in muster("run", "shift_labels", *data, *output_args)

    (tmp_path / "contacts").mkdir()
    batch = arrow_table(
        TABLE_SCHEMAS["contacts"], [{"contact_id": 1, "contacted_at": NOW}]
    )
    pq.write_table(batch, tmp_path / "contacts/1.parquet")
    input_args = "--arrivals", str(tmp_path)
    assert "2020-02-24" in muster(
        "stream", "daily_contacts", *data, *input_args, *output_args
    )
