"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from muster.errors import InvalidSetting
from muster.storage.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_app_folders: dict[tuple[str, str | None], TemporaryFolder] = {}
_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, Observation]] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return _new_path(_get_or_create_app_folder(spark), label)


def materialize(df: DataFrame, label: str, **aggregates: Column) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Unlike caching, a Parquet table truncates the lineage, allows column pruning for each reader
    and gives the planner accurate size statistics. The row count and any ``aggregates`` are
    collected during the write; see ``get_observed_metrics``.
    """
    spark = df.sparkSession
    observation = Observation()
    folder = TemporaryFolder(spark, _get_or_create_app_folder(spark).path)
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    observed_df = df.observe(observation, count("*").alias("rows"), *metrics)
    materialized_df = _write_and_read(observed_df, f"{folder.path}/{label}")
    _tables[materialized_df] = folder, observation
    return materialized_df


def get_observed_metrics(df: DataFrame) -> dict[str, Any]:
    """Return the ``rows`` count and aggregates of a ``materialize`` result, otherwise ``{}``."""
    return _tables[df][1].get if df in _tables else {}


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results. They must not be read afterwards."""
    for df in dfs:
        _tables.pop(df)[0].remove()


@contextmanager
def passing_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a ``materialize`` variant whose tables are deleted on exit, for long-running jobs."""
    folder = TemporaryFolder(spark, _get_or_create_app_folder(spark).path)
    try:
        yield lambda df, label: _write_and_read(df, _new_path(folder, label))
    finally:
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables, invalidating any DataFrames built on them."""
    with _lock:
        for key in [
            key for key in _app_folders if key[0] == spark.sparkContext.applicationId
        ]:
            _app_folders.pop(key).remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_path(folder: TemporaryFolder, label: str) -> str:
    return f"{folder.path}/{label}-{uuid4().hex[:12]}"


def _get_or_create_app_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    key = (sc.applicationId, shared_dir)
    with _lock:
        if key not in _app_folders:
            _app_folders[key] = TemporaryFolder(
                spark, shared_dir or _local_scratch_uri(sc.master)
            )
        return _app_folders[key]


def _local_scratch_uri(master: str) -> str:
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise InvalidSetting(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} share"
        )
    return Path(_local_temp_directory().name).as_uri()


@cache
def _local_temp_directory() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local mode, which Python deletes on process exit."""
    return tempfile.TemporaryDirectory(prefix="muster-", ignore_cleanup_errors=True)
