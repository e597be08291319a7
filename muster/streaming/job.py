"""Utilities for starting, resuming and reading a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from muster.session import STATE_STORE_SETTINGS, defaults
from muster.sources.schemas import Schema, to_ddl
from muster.storage.folders import Folder


@dataclass(frozen=True)
class StreamJob:
    """A set of streaming queries and the table they maintain, stored under ``path``.

    Checkpoints are stored alongside the table, so a job recreated with the same path resumes.

    Attributes:
        spark: The Spark session that runs the queries.
        path: The job's dedicated directory on shared storage.
        writers: Stream writers, keyed by query name.
        read: Returns the current contents of the table.
        reports: Readers for additional tables the job maintains, keyed by name.
        chained: Whether each query feeds the next through a ``StagingFolder``.
    """

    spark: SparkSession
    path: str
    writers: Mapping[str, DataStreamWriter]
    read: Callable[[], DataFrame]
    reports: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    chained: bool = False

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries with a Spark trigger, such as ``processingTime='1 minute'``."""
        return self._start(self.writers, trigger)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the table."""
        for query_names in zip(self.writers) if self.chained else [self.writers]:
            queries = self._start(query_names, {"availableNow": True})
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return self.read()

    def _start(self, names: Iterable[str], trigger: Mapping) -> list[StreamingQuery]:
        checkpoints = {name: f"{self.path}/checkpoints/{name}" for name in names}
        with defaults(self.spark, STATE_STORE_SETTINGS):
            return [
                self.writers[name]
                .trigger(**trigger)
                .start(checkpointLocation=checkpoint)
                for name, checkpoint in checkpoints.items()
            ]


class StagingFolder:
    """A Parquet staging folder between two streaming queries with different state keys.

    Spark allows only one aggregation per query in update mode. Each file is read once, but a batch
    replayed after a restart is written again, so the downstream query must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        Folder(spark, path).make()
        self._path, self._schema = path, schema
        self.arrivals = spark.readStream.schema(to_ddl(schema)).parquet(path)

    def send(self, df: DataFrame) -> None:
        """Cast ``df`` to the staging schema and append it to the ``arrivals`` stream."""
        columns = (col(name).cast(dtype) for name, dtype in self._schema.items())
        df.select(*columns).write.mode("append").parquet(self._path)


def foreach_update_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new and updated rows to ``handler``."""
    return stream_df.writeStream.outputMode("update").foreachBatch(handler)
