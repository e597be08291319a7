"""Tables partitioned by key or date so that selective reads avoid a full scan."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, unix_date, xxhash64

from muster.operators.skew import get_shuffle_partitions
from muster.session import literal_table
from muster.sources.schemas import Schema, to_ddl
from muster.storage.folders import Folder
from muster.storage.snapshots import StoredTable

# Days this far apart share a partition, so mistyped dates cannot inflate the partition count.
_DAY_FOLDERS = 64
_MIN_FOLDER_ROWS = 100
_SLOT, _FOLDER = "_slot", "slice"


@dataclass(frozen=True)
class DatePartitioning:
    """Partitions rows by *slot*, the epoch day of ``column``, to allow partition pruning."""

    column: str

    def slots_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct non-null epoch days in ``rows``."""
        return {
            day for (day,) in rows.select(self._slot()).dropna().distinct().collect()
        }

    def write(self, table: StoredTable, rows: DataFrame) -> None:
        """Overwrite ``table`` with ``rows`` using this partitioning."""
        epoch_day = self._slot()
        keyed_df = rows.withColumns(
            {_SLOT: epoch_day, _FOLDER: pmod(epoch_day, _DAY_FOLDERS)}
        )
        sorted_df = keyed_df.hint("rebalance", _FOLDER).sortWithinPartitions(
            _FOLDER, _SLOT
        )
        table.write(sorted_df, partition_by=[_FOLDER])

    def read(
        self,
        spark: SparkSession,
        tables: Sequence[StoredTable],
        schema: Schema,
        slots: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the ``schema`` columns of ``tables``, limited to the days in ``slots`` if given."""
        partitions = (
            range(_DAY_FOLDERS)
            if slots is None
            else {day % _DAY_FOLDERS for day in slots}
        )
        paths = [
            path
            for table in tables
            for path in _partition_paths(spark, table.location(), partitions)
        ]
        if not paths:
            return literal_table(spark, schema)
        df = spark.read.schema(to_ddl({**schema, _SLOT: "int"})).parquet(*paths)
        if slots is not None:
            df = df.filter(f"{_SLOT} IN ({', '.join(map(str, sorted(slots)))})")
        return df.select(*schema)

    def _slot(self) -> Column:
        return unix_date(col(self.column).cast("date"))


class StaticLookupTable:
    """A static table, hash-partitioned by ``keys`` for lookups from streaming micro-batches.

    ``build_fn`` is called only if ``path`` does not hold this ``edition`` yet. The partition count
    is up to twice the square root of the row count. Each key maps to one partition, so looking up
    100 keys reads about 1/20 of a million rows, or 1/600 of a billion.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        build_fn: Callable[[], DataFrame],
        edition: str = "",
    ):
        self._keys = list(keys)
        full_table, partitioned_table = (
            StoredTable(spark, f"{path}/{subdir}") for subdir in ("whole", "by_key")
        )
        version = partitioned_table.newest()
        if (
            not version
            or version.notes["edition"] != f"{edition} {full_table.number()}"
        ):
            df = full_table.write(build_fn())
            row_count = df.count()
            num_partitions = max(
                min(2 * math.isqrt(row_count), row_count // _MIN_FOLDER_ROWS), 1
            )
            keyed_df = df.withColumn(_FOLDER, self._folder(num_partitions))
            metadata = {
                "edition": f"{edition} {full_table.number()}",
                "folders": str(num_partitions),
            }
            partitioned_table.write(
                keyed_df.repartition(get_shuffle_partitions(spark), _FOLDER),
                metadata,
                [_FOLDER],
            )
        self.rows = full_table.read()
        self._by_key = partitioned_table.current()

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose keys appear in ``batch_df``.

        If the batch touches most partitions, return the unpartitioned copy instead, which has
        fewer, larger files.
        """
        spark = batch_df.sparkSession
        num_partitions = int(self._by_key.notes["folders"])
        partitions_df = (
            batch_df.dropna(subset=self._keys)
            .select(self._folder(num_partitions))
            .distinct()
        )
        partitions = [partition for (partition,) in partitions_df.collect()]
        if 2 * len(partitions) > num_partitions:
            return self.rows
        if paths := _partition_paths(spark, self._by_key.path, partitions):
            return spark.read.schema(self.rows.schema).parquet(*paths)
        return self.rows.limit(0)

    def _folder(self, num_partitions: int) -> Column:
        return pmod(xxhash64(*self._keys), num_partitions)


def _partition_paths(
    spark: SparkSession, location: str, partitions: Collection[int]
) -> list[str]:
    names = filter(
        Folder(spark, location).has,
        (f"{_FOLDER}={partition}" for partition in partitions),
    )
    return [f"{location}/{name}" for name in names]
