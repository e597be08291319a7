"""A merge-on-read table for incremental streaming upserts and deletes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from muster.operators.skew import first_per_group
from muster.session import literal_table
from muster.sources.schemas import Schema, to_ddl
from muster.storage.folders import Folder
from muster.storage.sliced import DatePartitioning
from muster.storage.snapshots import StoredTable

# Tombstone flag that marks a row's key as deleted.
DELETED_COLUMN = "_deleted"
_BASE, _CHANGES = "base", "changes"


class ChangeLog:
    """A Parquet changelog with one folder per batch. Reads return the latest row per key.

    Write cost scales with the size of the batch, not the table. Compaction is tiered: every
    ``compact_every`` batches are compacted, every ``compact_every`` of those results are compacted
    again, and so on. Write amplification and the number of folders to read therefore grow
    logarithmically with the batch count. A batch is visible only once committed, and rewriting it
    replaces it, so a stream can safely replay its last batch after a restart. Without ``keys``
    the table is append-only. Setting ``slicing`` enables partition pruning by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        slicing: DatePartitioning | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._slicing = slicing
        self._compact_every = compact_every
        self._stored_schema = {**schema, DELETED_COLUMN: "boolean", "_batch": "bigint"}

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its stored rows. The batch must have at most one row per key."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        batch_table = self._write(
            _CHANGES, batch_id, changes.withColumn("_batch", lit(batch_id))
        )
        if batch_id > 0 and batch_id % self._compact_every == 0:
            after = self._merged_after(batch_id)
            merged = self._newest([batch_table, *self._tables(batch_id, after)])
            # Keep tombstones unless this is a full compaction, or older rows would reappear.
            self._write(
                _BASE,
                batch_id,
                merged if after else merged.filter(~col(DELETED_COLUMN)),
            )
        return self._newest([batch_table]).select(*self.schema)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._table(_CHANGES, batch_id).exists()

    def read(
        self, before: int | None = None, slots: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` the given batch.

        ``slots`` prunes partitions, but the result may still include rows from other slots.
        """
        df = self._newest(self._tables(before), slots)
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema)

    def _merged_after(self, batch_id: int) -> int:
        """Return the last batch excluded from the compaction at ``batch_id``, or 0 if none is."""
        span = self._compact_every
        while batch_id % (span * self._compact_every) == 0:
            span *= self._compact_every
        return batch_id - span

    def _tables(self, before: int | None, after: int = 0) -> list[StoredTable]:
        """Return the fewest committed tables covering the batches between ``after`` and ``before``.

        Both bounds are exclusive, except that ``after=0`` means there is no lower bound.
        """
        batch_ids = sorted(
            map(int, Folder(self.spark, f"{self.path}/{_CHANGES}").names())
        )
        batch_ids = [n for n in batch_ids if before is None or n < before]
        tables = []
        while batch_ids and (batch_ids[-1] > after or not after):
            batch_id = batch_ids.pop()
            if (base := self._table(_BASE, batch_id)).exists():
                tables.append(base)
                last_excluded_id = self._merged_after(batch_id)
                batch_ids = [
                    n for n in batch_ids if last_excluded_id and n <= last_excluded_id
                ]
            elif self.has(batch_id):
                tables.append(self._table(_CHANGES, batch_id))
        return tables

    def _newest(
        self, tables: list[StoredTable], slots: Collection[int] | None = None
    ) -> DataFrame:
        if not tables:
            return literal_table(self.spark, self._stored_schema)
        if self._slicing:
            df = self._slicing.read(self.spark, tables, self._stored_schema, slots)
        else:
            paths = (table.location() for table in tables)
            df = self.spark.read.schema(to_ddl(self._stored_schema)).parquet(*paths)
        if self.keys and len(tables) > 1:
            df = first_per_group(df, self.keys, [desc("_batch")])
        return df

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> StoredTable:
        table = self._table(kind, batch_id)
        columns = (col(name).cast(dtype) for name, dtype in self._stored_schema.items())
        if self._slicing:
            self._slicing.write(table, df.select(*columns))
        else:
            table.write(df.select(*columns))
        return table

    def _table(self, kind: str, batch_id: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{kind}/{batch_id}")
