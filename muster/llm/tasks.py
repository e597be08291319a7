"""Helpers for running this package's Python code in Spark tasks."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from muster.llm.arrays import SLICE_BYTES, iter_slice_bounds

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def map_batches(df: DataFrame, schema: str, func: Callable, *args) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition. ``func`` must yield lists of columns."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches, *args):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], schema: str, func: Callable, *args
) -> DataFrame:
    """Apply ``func(table, *args)`` to each group. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group, *args), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *other_columns)`` as an Arrow UDF, about ``max_bytes`` of text per call."""
    _configure_session(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        bounds = iter_slice_bounds(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[start:end] for column in columns)) for start, end in bounds]
        )

    return arrow_udf(process_batch, return_type)(text, *other_columns)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends. Use for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and lower the default Arrow batch size, as workers do not need 64 MB."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6000000")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so that they do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        staging_dir = Path(SparkFiles.getRootDirectory(), uuid4().hex)
        staging_dir.mkdir()
        with zipfile.ZipFile(
            staging_dir / f"muster-{staging_dir.name}.zip", "x"
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        sc.addPyFile(archive.filename)
    _shipped_app_ids.add(sc.applicationId)
