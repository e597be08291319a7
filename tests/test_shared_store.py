"""Tests for concurrent and interrupted writes to a shared store. All data is synthetic."""

from datetime import date
from functools import partial
from threading import Barrier, Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import upper

from muster import ListReplaced, ListStore, Pull, PullSpec, WriteConflict
from muster.plans.corrections import Correction, correct
from muster.session import run_concurrently
from muster.sources.schemas import TABLE_SCHEMAS
from muster.storage.folders import Folder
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

DAY = date(2020, 3, 5)


@pytest.fixture
def operator(spark, tmp_path):
    """Return a factory that opens the shared store as a separate process would."""
    return partial(ListStore, spark, str(tmp_path))


@pytest.fixture
def record(spark, operator):
    def write_ledger_entries(name, *states):
        entries = [(7, state, DAY) for state in states]
        schema = "job_id bigint, state string, event_date date"
        operator().record(name, make_df(spark, schema, entries), NOW)

    return write_ledger_entries


@pytest.fixture
def recorded(operator):
    return lambda: rows(operator().ledger(), "table_name", "state")


@pytest.fixture(params=["local", "mounted"])
def root(request, spark, tmp_path):
    """Return a local path, or a ViewFs mount of it accessible only through the Hadoop API."""
    if request.param == "local":
        return str(tmp_path)
    host = f"made-up-{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{host}.link./at", tmp_path.as_uri()
    )
    return f"viewfs://{host}/at"


def test_create_does_not_overwrite_existing_file(spark, root):
    folder = Folder(spark, f"{root}/new")
    assert folder.create("deep/name", "first é") and not folder.create(
        "deep/name", "second"
    )
    assert folder.read_text("deep/name") == "first é" and folder.names() == ["deep"]


def test_exactly_one_concurrent_create_succeeds(spark, tmp_path):
    barrier = Barrier(12)

    def create_files():
        folder = Folder(spark, str(tmp_path))
        barrier.wait()
        return [folder.create(str(name)) for name in range(40)]

    assert [
        sum(created) for created in zip(*run_concurrently(spark, *[create_files] * 12))
    ] == [1] * 40


@pytest.mark.parametrize("early", [True, False])
def test_concurrent_ledger_writes_for_different_lists_lose_no_entries(
    record, recorded, early
):
    record("old", "BR")
    with meanwhile(lambda: record("b", "CL"), early):
        record("a", "BR", None)
    assert recorded() == [("a", None), ("a", "BR"), ("b", "CL"), ("old", "BR")]


@pytest.mark.parametrize("early", [True, False])
def test_concurrent_ledger_writes_for_same_list_do_not_interleave(
    record, recorded, early
):
    with meanwhile(lambda: record("a", "CL", "DX"), early):
        record("a", "BR")
    assert recorded() == [("a", "BR")]


def test_simultaneous_ledger_writes_all_succeed(spark, monkeypatch, record, recorded):
    names = ["a", "a", "a", "b", "c", "d"]
    write_parquet = DataFrameWriter.parquet
    barrier_released = Event()
    barrier = Barrier(len(names), action=barrier_released.set, timeout=120)

    def write_and_wait(writer, path):
        write_parquet(writer, path)
        if not barrier_released.is_set():
            barrier.wait()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_wait)
    run_concurrently(spark, *(partial(record, name, "BR", "CL") for name in names))
    assert recorded() == [(name, state) for name in "abcd" for state in ("BR", "CL")]


def test_readers_see_previous_snapshot_until_ledger_write_commits(
    operator, record, recorded
):
    record("a", "BR", "CL")
    snapshot_df = operator().ledger()
    mid_write_rows = []
    with meanwhile(lambda: mid_write_rows.extend(recorded())):
        record("a", "DX")
    assert (
        mid_write_rows
        == rows(snapshot_df, "table_name", "state")
        == [("a", "BR"), ("a", "CL")]
    )
    assert recorded() == [("a", "DX")]


def test_interrupted_write_does_not_block_readers_or_writers(record, recorded):
    record("a", "BR")
    for name in "ab":
        with interrupted():
            record(name, "CL")
    assert recorded() == [("a", "BR")]
    record("a", "DX")
    record("b", "DX")
    assert recorded() == [("a", "DX"), ("b", "DX")]


def test_adopted_ledger_rows_are_preserved_until_their_list_is_recorded(
    spark, operator, record
):
    def make_entry(name, state=None):
        return 1, name, state, NOW, None

    retained = [
        make_entry(None),
        make_entry("a/b"),
        make_entry("a/b"),
        make_entry("a_", "BR"),
    ]
    operator().own_ledger.adopt(
        make_df(
            spark,
            TABLE_SCHEMAS["ledger"],
            [*retained, make_entry("a"), make_entry("b")],
        )
    )
    record("a", "CL")
    record("b")
    history = make_sources(
        spark, ledger=[make_entry("a/b", "DX"), make_entry("b"), make_entry("c")]
    )
    assert rows(operator(history).ledger()) == [
        *retained,
        make_entry("c"),
        (7, "a", "CL", NOW, DAY),
    ]


def test_ledger_matches_stored_list_after_concurrent_pulls(spark, operator, recorded):
    tables = make_allocation_tables({1: {1: 1, 2: 1}}, {1: 1, 2: 1})
    tables["shifts"][1]["state"] = "CL"
    slow_pull, fast_pull = (
        Pull(
            make_sources(spark, **tables),
            operator(),
            PullSpec("a", NOW, filters={"ak_id_in": n}),
        )
        for n in (1, 2)
    )
    slow_pull.store_list()
    with meanwhile(fast_pull.publish), pytest.raises(ListReplaced):
        slow_pull.record()
    assert rows(operator().table("a").read(), "state1") == [("Caldmoor",)]
    assert recorded() == [("a", "CL")] and operator().is_recorded("a")


def test_last_started_write_wins_unless_based_on_stale_version(spark, root):
    table = StoredTable(spark, f"{root}/table")
    with meanwhile(lambda: table.write(spark.range(2))):
        table.write(spark.range(1))
    with pytest.raises(WriteConflict):
        table.write(spark.range(3), based_on=1)
    assert table.read().count() == 2


def test_concurrent_corrections_and_imports_lose_no_updates(spark, operator, tmp_path):
    operator().put(
        "a", make_df(spark, "venue1 string, city1 string", [("hq", "elm")]), NOW
    )
    with meanwhile(
        lambda: correct(operator().table("a"), [Correction("city1", "Elm Falls")])
    ):
        correct(operator().table("a"), [Correction("venue1", upper("venue1"))])
    assert rows(operator().table("a").read()) == [("HQ", "Elm Falls")]

    for name in "xy":
        (tmp_path / f"{name}.csv").write_text(
            f"table_name,cell\n{name},1005550100\n{name},n/a\n"
        )
    with meanwhile(
        lambda: operator().imported.import_files(f"{tmp_path}/y.csv"), at="/phones/"
    ):
        operator().imported.import_files(f"{tmp_path}/x.csv")
    for table in (operator().imported.phones, operator().imported.quarantine):
        assert rows(table.read(), "table_name") == [("x",), ("y",)]
