"""Helpers for building test tables and comparing results. All people and phones are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from muster import Sources
from muster.sources.schemas import TABLE_SCHEMAS, to_ddl

NOW = datetime(2020, 2, 24, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOOKUPS = [
    {"id": 1, "kind": "category", "code": "phone-bank", "label": "phone-bank"},
    {"id": 2, "kind": "state", "code": "BR", "label": "Brevania"},
    {"id": 3, "kind": "state", "code": "CL", "label": "Caldmoor"},
    {"id": 4, "kind": "blocked_name", "code": "test%"},
]


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    schema = _parse_schema(schema)
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        arrow_table(schema, rows), to_ddl(_parse_schema(schema))
    )


def _parse_schema(schema):
    return (
        dict(map(str.split, schema.split(","))) if isinstance(schema, str) else schema
    )


def make_sources(spark, **tables):
    dfs = {
        name: make_df(spark, TABLE_SCHEMAS[name], rows) for name, rows in tables.items()
    }
    return Sources.from_frames(spark, **dfs)


def write_tables(folder, **tables):
    """Write all input tables, empty where no rows are given, and return the folder."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_shift(shift_id, **overrides):
    """Build an eligible shift record with a unique ZIP code."""
    return {
        "id": shift_id,
        "campaign_id": 1,
        "title": f"Shift {shift_id}!",
        "city": "elm falls",
        "zip": f"site{shift_id}",
        "state": "BR",
        "address1": "1 Elm St",
        "venue": "Library",
        "starts_at": datetime(2020, 3, 5, 9, 5),
        "status": "active",
        "is_approved": True,
        "is_private": False,
        "attendee_count": 0,
        **overrides,
    }


def make_allocation_tables(miles, capacities, priorities=None):
    """Build input tables where account ``a`` is ``miles[a][s]`` miles from requested shift ``s``.

    Each shift is a separate sign-up event whose capacity comes from ``capacities``.
    """
    return {
        "lookups": LOOKUPS,
        "shifts": [make_shift(shift_id) for shift_id in capacities],
        "shift_links": [(shift_id, 100 + shift_id) for shift_id in capacities],
        "job_requests": [
            {
                "request_id": shift_id,
                "job_id": 7,
                "kind": "signup",
                "priority": (priorities or {}).get(shift_id),
                "mobilize_id": 100 + shift_id,
                "capacity": capacity,
                "ak_title": f"Request {shift_id}",
            }
            for shift_id, capacity in capacities.items()
        ],
        "accounts": [
            (person, "ann", "o'neil", f"home{person}", "BR") for person in miles
        ],
        "phones": [(1005550000 + person, person, None, 1) for person in miles],
        "zip_pairs": [
            (f"site{shift_id}", f"home{person}", float(distance))
            for person, distances in miles.items()
            for shift_id, distance in distances.items()
        ],
    }


def rows(df, *columns):
    """Collect ``columns`` (all by default) as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.select(*(columns or ["*"])).collect()), key=_nulls_first
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def run_sql(folder, query):
    """Run a DuckDB query on the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(folder, query):
    return run_sql(folder, query)[1]


def assert_matches_sql(df, folder, query):
    """Assert that ``df`` has the same columns and rows as the query result, ignoring row order."""
    columns, expected_rows = run_sql(folder, query)
    assert df.columns == columns
    actual = _to_multiset(df.collect())
    expected = _to_multiset(expected_rows)
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"


def _to_multiset(records):
    return Counter(
        tuple(
            f"{value + 1e-12:.9g}" if isinstance(value, float) else value
            for value in record
        )
        for record in records
    )


def write_json(path, value):
    path.write_text(json.dumps(value))
    return str(path)


@contextmanager
def meanwhile(action, early=False, at=""):
    """Inject ``action`` into the block's first Parquet write to a path containing ``at``.

    The action runs immediately after the write, or immediately before it if ``early`` is set.
    """
    original_write = DataFrameWriter.parquet
    pending = [action]

    def patched_write(writer, path, **options):
        steps = [lambda: original_write(writer, path, **options)]
        if at in path and pending:
            steps.insert(0 if early else 1, pending.pop())
        for step in steps:
            step()

    with patch.object(DataFrameWriter, "parquet", patched_write):
        yield
    assert not pending, f"nothing was written to {at}"


@contextmanager
def interrupted(at=""):
    """Simulate a crash after the block's first Parquet write to a path containing ``at``."""

    def simulate_crash():
        raise InterruptedError

    with pytest.raises(InterruptedError), meanwhile(simulate_crash, at=at):
        yield
