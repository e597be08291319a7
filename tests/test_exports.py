"""Tests for CSV exports, read back outside Spark, and send order. All data is synthetic."""

import csv
import math
import random
from collections import Counter
from datetime import date
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error

from muster import InvalidSetting, ListStore, Pull, PullSpec, WriteConflict
from muster.jobs import lists
from muster.plans import exports
from muster.plans.sending_order import sort_for_sending
from muster.storage.csv_files import header_bytes, record_bytes, write_csv
from tests.support import (
    NOW,
    make_df,
    rows,
    make_sources,
    sql_rows,
    make_allocation_tables,
    write_tables,
)

SCHEMA = "table_name string, city1 string, note string"
COLUMNS = ["table_name", "city1", "note"]
SPECIAL_CHARS = [
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\t",
    " ",
    "\\",
    "#",
    "'",
    "é",
    "🌻",
    "\ufeff",
    "\0",
    "+",
]


def random_special_texts(count):
    rng = random.Random(5)
    return [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(1, 6))) for _ in range(count)
    ]


def files(directory):
    return sorted(directory.rglob("*.csv"))


def records(file):
    with file.open(encoding="utf-8", newline="") as handle:
        header, *data_rows = csv.reader(handle)
    assert header == COLUMNS
    return [tuple(record) for record in data_rows]


def test_special_characters_round_trip_with_exact_byte_counts(spark, tmp_path):
    texts = [*random_special_texts(1500), "null", "note", "x" * 100_000]
    data = [("#a", city, note) for city, note in zip(texts, reversed(texts))] + [
        tuple(COLUMNS)
    ]
    df = make_df(spark, SCHEMA, data)
    assert rows(exports.export_by_list(df, str(tmp_path), COLUMNS), *COLUMNS) == sorted(
        data
    )
    assert sorted(
        record for file in files(tmp_path) for record in records(file)
    ) == sorted(data)

    body_bytes = sum(
        file.stat().st_size - header_bytes(COLUMNS) for file in files(tmp_path)
    )
    assert sum(size for (size,) in rows(df, record_bytes(COLUMNS))) == body_bytes


def test_export_by_city_writes_one_partition_per_city(spark, tmp_path):
    cities = [
        "a/b",
        "a_b",
        "A_B",
        "..",
        "St. Él",
        " ",
        "007",
        "7",
        "(none)",
        "x" * 400,
        "",
        None,
    ]
    df = make_df(spark, SCHEMA, [("list", city, "n") for city in cities])
    exports.export_by_city(df, str(tmp_path), COLUMNS)
    cities_per_file = sorted(
        [city for _, city, _ in records(file)] for file in files(tmp_path)
    )
    assert cities_per_file == [["", ""], *sorted([city] for city in cities if city)]


def test_previous_export_is_replaced_only_on_success(spark, tmp_path):
    export_dir = tmp_path / "export"

    def export(city, note=col("note")):
        df = (
            make_df(spark, SCHEMA, [("a", city)])
            .repartition(1)
            .withColumn("note", note)
        )
        return exports.export_by_city(df, str(export_dir), COLUMNS)

    export("Old")
    (export_dir / "theirs.txt").write_text("keep")
    with pytest.raises(Exception, match="broken"):
        export("Failed", raise_error("broken").cast("string"))
    assert [records(file) for file in files(export_dir)] == [[("a", "Old", "")]]

    assert rows(export("New"), "city1") == [("New",)]
    assert [records(file) for file in files(export_dir)] == [[("a", "New", "")]]
    archived = files(tmp_path / "export_superseded")
    assert [records(file) for file in archived] == [[("a", "Old", "")]]
    assert (export_dir / "theirs.txt").read_text() == "keep"


@pytest.mark.parametrize("archive", ["elsewhere", None])
def test_rerun_archives_stale_files_outside_output_dir(spark, tmp_path, archive):
    output_dir = tmp_path / "out"
    archive_dir = archive and str(tmp_path / archive)
    for city in ("Old", "New"):
        input_dir = write_tables(
            tmp_path / city, past_lists=[{"table_name": "a", "city1": city}]
        )
        lists.export_by_city(spark, input_dir, str(output_dir), archive_dir)
    assert [file.parent.name for file in files(output_dir)] == ["city=New"]
    assert [
        file.parent.name for file in files(tmp_path / (archive or "out_superseded"))
    ] == ["city=Old"]


@pytest.mark.parametrize(
    "archive", ["{0}/out", "file://{0}/out/old/", "{0}/in/../out/old"]
)
def test_rejects_archive_inside_output_dir(spark, tmp_path, archive):
    input_dir = write_tables(tmp_path / "in")
    with pytest.raises(InvalidSetting, match="outside"):
        lists.export_by_city(
            spark, input_dir, f"{tmp_path}/out", archive.format(tmp_path)
        )
    assert not (tmp_path / "out").exists()


def test_concurrent_export_raises_write_conflict_and_cleans_up(spark, tmp_path):
    def export(city):
        df = make_df(spark, SCHEMA, [("a", city)])
        exports.export_by_city(df, str(tmp_path / "export"), COLUMNS)

    def write_with_race(*args):
        write_csv(*args)
        with patch("muster.storage.csv_files.write_csv", write_csv):
            export("Fast")

    with patch("muster.storage.csv_files.write_csv", write_with_race), pytest.raises(
        WriteConflict
    ):
        export("Slow")
    assert [file.parent.name for file in files(tmp_path / "export")] == ["city=Fast"]


def test_list_and_exports_interleave_shifts_without_broadcast_joins(strained, tmp_path):
    tables = make_allocation_tables(
        {person: {person % 4: 1} for person in range(400)}, dict.fromkeys(range(4), 9)
    )
    for shift in tables["shifts"]:
        shift["starts_at"] = shift["starts_at"].replace(day=1 + shift["id"])
    sources = make_sources(strained, **tables)
    store = ListStore(strained, str(tmp_path))
    stored_df = Pull(
        sources, store, PullSpec("week", NOW, exclude_active=False)
    ).store_list()

    def is_interleaved(shifts):
        return (
            len(set(shifts)) == 4
            and sum(a != b for a, b in pairwise(shifts)) > len(shifts) / 2
        )

    assert is_interleaved([row.ak_event_id for row in stored_df.collect()])
    list_df = exports.as_list_rows(stored_df, "week")
    path = store.export_path("week")
    dated_df = exports.with_event_dates(list_df, sources.shifts)
    for export, df, *options in [
        (exports.export_by_list, list_df),
        (exports.export_by_city, list_df),
        (
            exports.export_by_day,
            dated_df,
            exports.assign_day_batches(dated_df, cuts=[]),
        ),
        (exports.export_by_size, list_df, 35_000),
    ]:
        export(df, path, stored_df.columns, *options)
        for file in files(tmp_path / "exports/week"):
            reader = csv.DictReader(file.read_text().splitlines())
            assert is_interleaved(
                [row["ak_event_id"] for row in reader]
            ), export.__name__


def test_days_are_batched_in_calendar_order(spark, tmp_path):
    days = [
        date(2020, 3, 2),
        date(2020, 2, 28),
        date(2020, 3, 10),
        date(2020, 3, 2),
        None,
    ]
    df = make_df(
        spark, "table_name string, event_date date", [("a", day) for day in days]
    )
    exported_df = exports.export_by_day(
        df, str(tmp_path), df.columns, exports.assign_day_batches(df, cuts=[1, 2])
    )
    assert rows(exported_df, "batch", "event_date") == sorted(zip([2, 1, 3, 2], days))
    assert rows(exports.undated_rows(df)) == [("a", 1)]
    with pytest.raises(InvalidSetting):
        exports.assign_day_batches(df, cuts=[2, 2])


def test_export_by_size_respects_file_size_limit(either, tmp_path):
    rng, limit = random.Random(8), 400
    body_limit = limit - header_bytes(COLUMNS)
    data = [("long", "a\nb", "é" * rng.choice([1, 5, 20, 80])) for _ in range(150)]
    data += [("long", "c", "x" * length) for length in (250, 900)] + [
        ("copies", "c", "n")
    ] * 200
    data += [("fits", "c", "x" * 300), ("fits", "c", "x" * (body_limit - 316))]
    exports.export_by_size(make_df(either, SCHEMA, data), str(tmp_path), COLUMNS, limit)

    assert sorted(
        record for file in files(tmp_path) for record in records(file)
    ) == sorted(data)
    assert all(
        file.stat().st_size <= limit or len(records(file)) == 1
        for file in files(tmp_path)
    )
    for list_dir in tmp_path.glob("*/list=*"):
        parts = sorted(
            int(file.parent.name.removeprefix("part=")) for file in files(list_dir)
        )
        body_bytes = sum(
            min(file.stat().st_size, limit) - limit + body_limit
            for file in files(list_dir)
        )
        assert parts == list(range(1, len(parts) + 1))
        assert len(parts) <= 2 * math.ceil(body_bytes / body_limit)
    assert [file.stat().st_size for file in tmp_path.glob("*/list=fits/*/*.csv")] == [
        limit
    ]


def test_size_capped_export_reports_row_and_file_counts(spark, sample_dir, tmp_path):
    report_df = lists.export_size_capped(
        spark, sample_dir, str(tmp_path), limit=100_000
    )
    expected = sql_rows(
        sample_dir, "SELECT table_name, count(*), true FROM past_lists GROUP BY 1"
    )
    assert rows(report_df, "table_name", "row_count", "within_limit") == sorted(
        expected
    )
    assert (
        sum(row.file_count for row in report_df.collect())
        == len(files(tmp_path))
        > len(expected)
    )


def test_send_order_is_deterministic_for_a_given_seed(spark, strained):
    data = [("a", "distinct", str(n)) for n in range(500)] + [
        ("a", "copies", None)
    ] * 2500
    data += [("b", None, "x"), ("b", "x", None)]
    ordered = rows(sort_for_sending(make_df(spark, SCHEMA, data), 42))
    assert ordered == rows(sort_for_sending(make_df(strained, SCHEMA, data[::-1]), 42))
    assert ordered != rows(sort_for_sending(make_df(spark, SCHEMA, data), 43))

    assert Counter(row[1:] for row in ordered) == Counter(data)
    assert [position for position, name, *_ in ordered if name == "a"] == list(
        range(1, 3001)
    )
    first_half = Counter(city for position, _, city, _ in ordered if position <= 1500)
    assert 200 < first_half["distinct"] < 300


def test_lists_are_stored_in_send_order(spark, sample_dir, tmp_path):
    shuffled_df = lists.shuffle_lists(spark, sample_dir, str(tmp_path))
    stored_rows = sql_rows(
        sample_dir, f"SELECT table_name, position FROM '{tmp_path}/*/*/*.parquet'"
    )
    assert stored_rows == rows(shuffled_df, "table_name", "position")
    assert [(len(stored_rows),)] == sql_rows(
        sample_dir, "SELECT count(*) FROM past_lists"
    )


def test_export_by_size_sorts_only_records_near_file_boundaries(spark, tmp_path):
    data = [("long", "c", f"{i:05d}") for i in range(4_000)]
    limit = header_bytes(COLUMNS) + 13 * 1_000 + 12
    with patch.object(
        exports, "running_totals", wraps=exports.running_totals
    ) as totals_spy:
        exports.export_by_size(
            make_df(spark, SCHEMA, data), str(tmp_path), COLUMNS, limit
        )
    assert sum(call.args[0].count() for call in totals_spy.call_args_list) < 500
    assert [len(records(file)) for file in files(tmp_path)] == [1_000] * 4
    assert (
        sorted(record for file in files(tmp_path) for record in records(file)) == data
    )
