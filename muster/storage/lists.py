"""Storage for published lists and the ledger that records them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, lit, map_from_arrays, split

from muster.errors import InvalidSetting, ListReplaced
from muster.functions.clock import wall_clock
from muster.operators.exclusions import WEEK, keyless_cells, filter_list_rows
from muster.session import literal_table
from muster.settings import list_name
from muster.sources.exclusion_files import ExclusionTable
from muster.sources.schemas import conform_to_schema
from muster.sources.tables import Sources
from muster.storage.folders import Folder
from muster.storage.ledger import LEDGER_SCHEMA, Ledger
from muster.storage.snapshots import (
    SnapshotStore,
    StoredTable,
    get_published_versions,
    retry_on_conflict,
)

log = logging.getLogger(__name__)


class ListStore:
    """Stores lists, drafts, reports, imported exclusions and the ledger under one root directory.

    ``history`` provides read-only ``past_lists`` and ``ledger`` tables for externally created
    lists. They are treated like stored lists, but a stored list of the same name takes precedence.
    Any number of processes can use the same store concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, history: Sources | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports_root = f"{self.root}/exports"
        self.history = history or Sources.from_frames(spark)
        self.own_ledger = Ledger(spark, f"{self.root}/ledger")
        self.imported = ExclusionTable(spark, f"{self.root}/imported")

    def table(self, name: str) -> StoredTable:
        """Return the table for the list ``name``, whether or not it has been published."""
        return StoredTable(self.spark, self._path("lists", name))

    def report(self, name: str, report_name: str) -> StoredTable:
        """Return the table for one report on the list ``name``."""
        return StoredTable(self.spark, f"{self._path('reports', name)}/{report_name}")

    def drafts(self, name: str) -> SnapshotStore:
        """Return the store of draft pulls for the list ``name``."""
        return SnapshotStore(self.spark, self._path("drafts", name))

    def export_path(self, name: str) -> str:
        """Return the CSV export path for the list ``name``."""
        return self._path("exports", name)

    def names(self) -> list[str]:
        """Return the names of the lists that have a committed version in this store."""
        return list(get_published_versions(self.spark, f"{self.root}/lists"))

    def known_lists(self, condition: Column) -> DataFrame:
        """Return each stored, imported or archived ``table_name`` that matches ``condition``."""
        stored_df = literal_table(
            self.spark, {"table_name": "string"}, zip(self.names())
        )
        external_df = self._outside_cells().select("table_name")
        return stored_df.unionByName(external_df).filter(condition).distinct()

    def named_lists(self, names: Collection[str]) -> DataFrame:
        """Validate ``names`` and return them as a DataFrame.

        Unknown names raise ``InvalidSetting``, as a typo would let excluded people be texted.
        """
        is_requested = col("table_name").isin(*names)
        recorded_df = self.ledger().filter(is_requested).select("table_name").distinct()
        known_df = self.known_lists(is_requested).unionByName(recorded_df)
        if unknown := set(names) - {row.table_name for row in known_df.collect()}:
            raise InvalidSetting(f"unknown exclusions {sorted(unknown)}")
        return literal_table(
            self.spark, {"table_name": "string"}, zip(sorted(set(names)))
        )

    def own_names(self, lists: DataFrame) -> list[str]:
        """Return the names in ``lists`` that are published here, without opening other lists."""
        dir_names = Folder(self.spark, f"{self.root}/lists").names()
        candidates_df = (
            lists.filter(col("table_name").isin(dir_names))
            .select("table_name")
            .distinct()
        )
        names = sorted(name for (name,) in candidates_df.collect()) if dir_names else []
        return [name for name in names if self.table(name).exists()]

    def cells(self, lists: DataFrame) -> DataFrame:
        """Return ``table_name`` and ``cell`` for all rows of ``lists``, reading no other list."""
        stored_names = self.own_names(lists)
        external_df = filter_list_rows(
            self._outside_cells(), lists.filter(~col("table_name").isin(stored_names))
        )
        return external_df.unionByName(self._own_cells(stored_names))

    def keyless_cells(self, lists: DataFrame) -> DataFrame:
        """Return cell numbers in ``lists`` with no phone key, including quarantined imports."""
        keyless_df = keyless_cells(self.cells(lists))
        if not self.imported.quarantine.exists():
            return keyless_df
        quarantined_df = filter_list_rows(
            self.imported.quarantine.read(), lists
        ).select(keyless_df.columns)
        grouped = keyless_df.unionByName(quarantined_df).groupBy(
            "table_name", "cell", "reason"
        )
        return grouped.agg(F.sum("row_count").alias("row_count"))

    def texts_of_week(
        self, as_of: datetime, ignoring: Collection[str] = ()
    ) -> DataFrame:
        """Return ``table_name``, ``cell`` and ``texted_at`` for recently recorded lists.

        Covers lists recorded in this store in the week up to ``as_of``. Actual send times are
        unknown, so the pull time is used as ``texted_at``.
        """
        created_at = col("created_at")
        in_week = (created_at > wall_clock(as_of - WEEK)) & (
            created_at <= wall_clock(as_of)
        )
        recorded_df = self.own_ledger.read().filter(
            in_week & ~col("table_name").isin(*ignoring)
        )
        pull_times = dict(
            recorded_df.groupBy("table_name").agg(F.min(created_at)).collect()
        )
        pull_time_map = map_from_arrays(
            lit(list(pull_times)), array(*map(wall_clock, pull_times.values()))
        )
        texted_at = pull_time_map.cast("map<string, timestamp_ntz>")[col("table_name")]
        return self._own_cells(pull_times).withColumn("texted_at", texted_at)

    def ledger(self) -> DataFrame:
        """Return the jobs and states each list was pulled for, with their last event dates."""
        return self.own_ledger.read(beneath=self.history.ledger)

    def put(
        self,
        name: str,
        df: DataFrame,
        as_of: datetime,
        after: Sequence[str] = (),
        pull: str | None = None,
        gives_way: bool = False,
    ) -> DataFrame:
        """Overwrite the list ``name`` and return the stored rows.

        ``df`` holds the rows pulled at ``as_of``, excluding people on the lists in ``after``.
        ``pull`` is a unique run ID. ``gives_way`` marks a list that is meant to exclude everyone
        on an active list.
        """
        metadata = {"pull": pull or uuid4().hex, "gives_way": str(gives_way)}
        stored_df = self.table(name).write(df, metadata | self._origin(as_of, after))
        log.info("stored list %s", name)
        return stored_df

    def record(
        self, name: str, entries: DataFrame, as_of: datetime, pull: str | None = None
    ) -> None:
        """Replace the ledger rows for the list ``name`` only. Safe under concurrent writes.

        ``entries`` provides the ``job_id``, ``state`` and last ``event_date`` of each row. Raises
        ``ListReplaced`` if ``pull`` is given and another pull has since overwritten the list, so
        that the ledger stays consistent with the list's contents.
        """
        stamped_df = entries.withColumns(
            {"table_name": lit(name), "created_at": wall_clock(as_of)}
        )
        ledger_df = conform_to_schema(stamped_df, LEDGER_SCHEMA, "ledger entries").hint(
            "rebalance"
        )
        table = self.own_ledger.table(self._valid(name))

        def try_write() -> None:
            base_version = table.number()
            current_pull = self.pull_of(name)
            if pull not in (None, current_pull):
                raise ListReplaced(
                    f"another pull replaced the list {name} before it was recorded"
                )
            table.write(ledger_df, {"pull": current_pull}, based_on=base_version)

        retry_on_conflict(try_write)
        log.info("recorded list %s", name)

    def pull_of(self, name: str) -> str:
        """Return the pull ID of the list ``name``, or an empty string if there is no such list."""
        return (
            version.notes.get("pull", "")
            if (version := self.table(name).newest())
            else ""
        )

    def gives_way(self, name: str) -> bool:
        """Return whether the published list ``name`` is meant to exclude phones on active lists."""
        return self.table(name).notes().get("gives_way") == str(True)

    def is_stored(self, name: str, as_of: datetime, after: Sequence[str] = ()) -> bool:
        """Return whether the list is published for ``as_of`` and the current pulls of ``after``."""
        table = self.table(name)
        return (
            table.exists()
            and self._origin(as_of, after).items() <= table.notes().items()
        )

    def is_recorded(self, name: str) -> bool:
        """Return whether the ledger reflects the current pull of the list ``name``."""
        ledger_version = self.own_ledger.table(self._valid(name)).newest()
        return ledger_version is not None and ledger_version.notes[
            "pull"
        ] == self.pull_of(name)

    def _origin(self, as_of: datetime, after: Sequence[str]) -> dict[str, str]:
        upstream_pulls = (self.table(name).notes().get("pull", name) for name in after)
        return {"pulled_at": as_of.isoformat(), "after": " ".join(upstream_pulls)}

    def _own_cells(self, names: Collection[str]) -> DataFrame:
        """Read the lists in one scan, parsing names from ``<name>/<version>/<file>`` paths."""
        if not names:
            return literal_table(self.spark, {"table_name": "string", "cell": "string"})
        paths = [self.table(name).location() for name in names]
        name = element_at(split("_metadata.file_path", "/"), -3).alias("table_name")
        return (
            self.spark.read.schema("cell string").parquet(*paths).select(name, "cell")
        )

    def _outside_cells(self) -> DataFrame:
        archived_df = self.history.past_lists.select("table_name", "cell")
        if self.imported.phones.exists():
            return archived_df.unionByName(self.imported.cells())
        return archived_df

    def _path(self, subdir: str, name: str) -> str:
        return f"{self.root}/{subdir}/{self._valid(name)}"

    @staticmethod
    def _valid(name: str) -> str:
        try:
            return list_name(name)
        except (TypeError, ValueError) as error:
            raise InvalidSetting(f"invalid list name {name!r}: {error}") from None
