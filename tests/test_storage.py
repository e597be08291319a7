"""Tests for atomic table publishing and scratch directory isolation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from muster import InvalidSetting, ListStore, NotPublished
from muster.plans.corrections import Correction, correct
from muster.plans.repull import diff_assignments, merge_changes
from muster.storage.changelog import DELETED_COLUMN, ChangeLog
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
    release_scratch,
    new_scratch_path,
)
from muster.storage.snapshots import StoredTable
from tests.support import make_df, rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_uncommitted_version_is_never_read(spark, table):
    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(write_then_fail)
    with pytest.raises(NotPublished):
        table.read()

    table.write(spark.range(2))
    with pytest.raises(InterruptedError):
        table.publish(write_then_fail)
    assert rows(table.read()) == [(0,), (1,)]
    assert [Path(path).name for path in table.superseded()] == ["v00000001"]


def test_failed_correction_leaves_table_unchanged(spark, table):
    table.write(
        make_df(spark, "venue1 string", [("field hq",), ("Library",), (None,)]),
        {"by": "me"},
    )
    venue_correction = Correction.where_containing("venue1", "HQ", "the Office")
    with pytest.raises(Exception, match="broken"):
        correct(table, [venue_correction, Correction("venue1", raise_error("broken"))])
    with pytest.raises(InvalidSetting, match="venue2"):
        correct(table, [venue_correction, Correction("venue2", "x")])
    assert rows(table.read()) == [(None,), ("Library",), ("field hq",)]

    assert rows(correct(table, [venue_correction])) == [
        (None,),
        ("Library",),
        ("the Office",),
    ]
    assert table.notes()["by"] == "me"


def test_merge_changes_applies_assignment_diff_idempotently(spark, table):
    schema = "external_id string, event_id bigint, phone bigint"
    old_df = table.write(
        make_df(spark, schema, [("a", 1, None), ("b", 1, 5), ("c", 1, None)])
    )
    new_df = make_df(spark, schema, [("a", 1, None), ("c", 1, 7), ("d", 2, 8)])
    changes_df = diff_assignments(old_df, new_df)
    change_types = dict(rows(changes_df, "external_id", "change"))
    assert change_types == {"b": "removed", "c": "changed", "d": "added"}
    assert (
        rows(merge_changes(table, changes_df))
        == rows(merge_changes(table, changes_df))
        == rows(new_df)
    )


def test_change_log_keeps_latest_row_per_key(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    log = ChangeLog(spark, str(tmp_path), schema, ["key"], compact_every=2)

    def apply_batch(batch_id, *changes):
        log.apply(
            make_df(spark, {**schema, DELETED_COLUMN: "boolean"}, changes), batch_id
        )

    assert rows(log.read()) == []
    apply_batch(0, ("a", 1, False), ("b", 1, False), (None, 1, False))
    apply_batch(1, ("a", 2, False), ("lost", 2, False))
    apply_batch(1, ("a", 3, False))
    apply_batch(2, ("b", None, True))
    apply_batch(3, (None, 4, False))
    assert rows(log.read()) == [(None, 4), ("a", 3)]
    assert rows(log.read(before=2)) == [(None, 1), ("a", 3), ("b", 1)]
    input_dirs = {"/".join(Path(file).parts[-4:-2]) for file in log.read().inputFiles()}
    assert input_dirs == {"base/2", "changes/3"}

    apply_batch(4, ("c", 5, False))
    apply_batch(5, ("a", None, True))
    apply_batch(6, ("d", 6, False))
    assert rows(log.read()) == [(None, 4), ("c", 5), ("d", 6)]
    input_dirs = {"/".join(Path(file).parts[-4:-2]) for file in log.read().inputFiles()}
    assert input_dirs == {"base/4", "base/6"}
    assert rows(StoredTable(spark, str(tmp_path / "base/6")).read(), "key") == [
        ("a",),
        ("d",),
    ]


def test_store_rejects_path_traversal_in_list_name(spark, tmp_path):
    with pytest.raises(InvalidSetting):
        ListStore(spark, str(tmp_path)).table("../elsewhere")


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "theirs").write_text("keep")
    scratch_file = Path(
        materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file://")
    )
    assert checkpoint_dir in scratch_file.parents
    release_scratch(spark)
    assert not scratch_file.exists() and (checkpoint_dir / "theirs").exists()


def test_materialized_table_records_metrics_and_can_be_released(spark):
    numbers_df = materialize(spark.range(4), "numbers", total=F.sum("id"))
    assert (
        get_observed_metrics(numbers_df) == {"rows": 4, "total": 6}
        and get_observed_metrics(numbers_df.limit(1)) == {}
    )
    scratch_file = Path(numbers_df.inputFiles()[0].removeprefix("file://"))
    release_materialized(numbers_df)
    assert not scratch_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(InvalidSetting, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "numbers")
