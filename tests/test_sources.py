"""Tests for reading, validating and importing sources. Invalid rows and phones are synthetic."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from muster import SchemaMismatch, Sources
from muster.sources.exclusion_files import DELIVERY_SCHEMA, ExclusionTable
from muster.sources.schemas import TABLE_SCHEMAS
from muster.sources.validation import validate
from muster.storage.csv_files import read_large_csv
from muster.storage.snapshots import StoredTable
from tests.support import (
    LOOKUPS,
    arrow_table,
    make_df,
    rows,
    make_sources,
    write_tables,
)


def test_schema_mismatch_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        arrow_table("phone string, person_id int", []), f"{data_dir}/phones.parquet"
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        validate(Sources.from_folder(spark, data_dir), str(tmp_path / "out"))
    assert "phone is string, expected bigint" in str(exc_info.value)
    assert "actionkit_id (bigint) is missing" in str(exc_info.value)
    assert "person_id" not in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_reads_tables_from_catalog(spark):
    extra_column_df = make_df(
        spark, {"extra": "int", **TABLE_SCHEMAS["zip_pairs"]}, [(1, "a", "b", 2.0)]
    )
    extra_column_df.createOrReplaceGlobalTempView("zip_pairs")
    assert rows(Sources.from_catalog(spark, "global_temp").zip_pairs) == [
        ("a", "b", 2.0)
    ]


def test_quarantined_row_lists_all_failed_rules(spark, tmp_path):
    valid = {"contact_id": 1, "voter_zip": "04185", "voter_state": "BR"}
    invalid = {
        "contact_id": 2,
        "voter_zip": "4185",
        "support_int": 9,
        "actionkit_id": 5,
    }
    sources = make_sources(
        spark,
        contacts=[valid, invalid, invalid],
        lookups=LOOKUPS,
        zip_pairs=[("x", "04185", 1.0)],
    )
    validate(sources, str(tmp_path))
    validated_df = StoredTable(spark, str(tmp_path / "contacts")).read()
    quarantined = (
        2,
        "quarantined",
        ["bad_zip", "bad_state", "bad_score", "no_account"],
    )
    actual = rows(validated_df, "contact_id", "verdict", "broken_rules")
    assert actual == [(1, "passed", []), quarantined, quarantined]


def test_exclusion_imports_merge_idempotently(spark, tmp_path):
    first_csv = tmp_path / "first.csv"
    second_csv = tmp_path / "second.csv"
    lines = [
        "table_name,cell",
        "a,+11005550100",
        "a,0005550100",
        "a,1005550100 ",
        "b,",
        "",
    ]
    first_csv.write_bytes("\r\n".join(lines).encode())
    second_csv.write_text("table_name,cell\na,1005550100\na,1005550101\n")
    table = ExclusionTable(spark, str(tmp_path / "table"))

    for _ in range(2):
        assert rows(table.import_files(str(first_csv))) == [
            ("a", 3, 1, 2),
            ("b", 1, 1, 0),
        ]
    assert rows(table.import_files(str(second_csv))) == [("a", 2, 0, 3)]
    assert rows(table.cells(), "cell") == [
        ("0005550100",),
        ("1005550100",),
        ("1005550101",),
    ]
    quarantined = rows(table.quarantine.read(), "cell", "reason", "row_count")
    assert quarantined == [(None, "empty", 1), ("1005550100 ", "not_digits", 1)]


@pytest.mark.parametrize(
    "cell, is_split", [('say "no", twice', True), ("one\na,two", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, cell, is_split
):
    records = [(f"list {n}", cell if n % 3 else " +1005550100") for n in range(900)]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [list(DELIVERY_SCHEMA), *records]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    csv_df = read_large_csv(session, str(tmp_path), DELIVERY_SCHEMA)
    assert rows(csv_df, *DELIVERY_SCHEMA) == sorted(records)
    assert (len(set(rows(csv_df, spark_partition_id()))) > 1) == is_split


def test_multiline_field_disables_splitting_only_for_its_file(spark, tmp_path):
    cells = {
        "plain one.csv": "1005550100",
        "broken, 100%.csv": "one\na,two",
        "quoted.csv": "a,b",
    }
    for name, cell in cells.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [list(DELIVERY_SCHEMA), *[(name, cell)] * 900]
            )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    csv_df = read_large_csv(session, str(tmp_path), DELIVERY_SCHEMA)
    assert rows(csv_df, *DELIVERY_SCHEMA) == sorted([*cells.items()] * 900)
    partition_counts = Counter(
        name for name, _ in set(rows(csv_df, "table_name", spark_partition_id()))
    )
    assert [partition_counts[name] > 1 for name in cells] == [True, False, True]


def test_import_rejects_mismatched_csv_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("cell,table_name\n1005550100,a\n")
    table = ExclusionTable(spark, str(tmp_path / "table"))
    with pytest.raises(Exception, match="header"):
        table.import_files(str(tmp_path / "swapped.csv"))
    assert not table.phones.exists()
