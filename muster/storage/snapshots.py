"""Versioned snapshots with atomic commits and optimistic concurrency control."""

from __future__ import annotations

import json
import logging
import random
import re
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from muster.errors import NotPublished, WriteConflict
from muster.storage.folders import Folder

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_PUBLISHED.json"
_MAX_ATTEMPTS = 12


class Version(NamedTuple):
    """A committed version and its commit metadata."""

    number: int
    path: str
    notes: dict[str, str]


class SnapshotStore:
    """A directory of numbered versions, in which the latest committed version is current.

    A writer reserves a version number, writes the data and then creates a commit marker. A failed
    write therefore leaves the previous version current without blocking others, and a table can be
    overwritten from its own contents. Concurrent writers only need to share the directory.
    Superseded versions stay on disk, subject to the owner's retention policy; see ``superseded``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    def newest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in reversed(self._numbers()):
            marker = _marker_path(number)
            if self._folder.has(marker) and (
                metadata := self._folder.read_text(marker)
            ):
                return Version(
                    number, f"{self.path}/{_version_name(number)}", json.loads(metadata)
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``NotPublished``."""
        if version := self.newest():
            return version
        raise NotPublished(f"nothing has been published at {self.path}")

    def number(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return version.number if (version := self.newest()) else 0

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.newest() is not None

    def location(self) -> str:
        """Return the path of the current version."""
        return self.current().path

    def notes(self) -> dict[str, str]:
        """Return the commit metadata of the current version."""
        return self.current().notes

    def superseded(self) -> list[str]:
        """Return the paths of older versions and failed writes, which no new reader will open."""
        current = _version_name(self.current().number)
        versions = (
            name for name in self._folder.names() if re.fullmatch(r"v\d{8}", name)
        )
        return [f"{self.path}/{version}" for version in versions if version < current]

    def publish(
        self,
        write_fn: Callable[[str], None],
        notes: Mapping[str, str] | None = None,
        based_on: int | None = None,
    ) -> str:
        """Call ``write_fn`` with a new version's path, commit the version and return its path.

        Among concurrent writes, the one that started last wins. A write derived from version
        ``based_on`` raises ``WriteConflict`` instead of superseding a later version, and causes
        any in-flight writes that it would supersede to raise ``WriteConflict``.
        """
        number = max(self._numbers(), default=0) + 1
        while not self._folder.create(f"_{_version_name(number)}.claim"):
            number += 1
        path = f"{self.path}/{_version_name(number)}"
        try:
            write_fn(path)
        except AnalysisException:
            # Spark rejects the path if a concurrent writer already left an abort marker there.
            if not self._folder.has(_marker_path(number)):
                raise
        can_commit = based_on is None or self._cancel_rivals(based_on, number)
        if not (
            can_commit
            and self._folder.create(_marker_path(number), json.dumps(dict(notes or {})))
        ):
            raise WriteConflict(
                f"another writer changed {self.path} meanwhile; write again"
            )
        return path

    def _cancel_rivals(self, based_on: int, reserved_number: int) -> bool:
        """Abort intervening writes with empty markers; return whether ``based_on`` is current."""
        for number in range(based_on + 1, reserved_number):
            self._folder.create(_marker_path(number))
        return self.number() == based_on

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"_?v(\d{8})(\.claim)?", name) for name in self._folder.names()
        )
        return sorted({int(match[1]) for match in matches if match})


class StoredTable(SnapshotStore):
    """A snapshot store in which each version is a Parquet table."""

    def write(
        self,
        rows: DataFrame,
        notes: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        based_on: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows."""
        writer = rows.write.partitionBy(*partition_by).option("compression", "zstd")
        notes = {**(notes or {}), "schema": rows.schema.json()}
        path = self.publish(writer.parquet, notes, based_on)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one, with the schema it was written with."""
        version = version or self.current()
        schema = StructType.fromJson(json.loads(version.notes["schema"]))
        return self.spark.read.schema(schema).parquet(version.path)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        empty: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the table, preserving its metadata, and return the stored rows.

        On a write conflict, the transform is retried against the latest version. If the table has
        never been published and ``empty`` is given, it is used as the initial contents.
        """

        def try_update() -> DataFrame:
            version = self.current() if empty is None else self.newest()
            if version is None:
                return self.write(transform(empty), based_on=0)
            return self.write(
                transform(self.read(version)), version.notes, based_on=version.number
            )

        return retry_on_conflict(try_update)


def get_published_versions(spark: SparkSession, path: str) -> dict[str, Version]:
    """Return the current version of each published subdirectory of ``path``, keyed by name."""
    names = (name for name in Folder(spark, path).names() if name[0].isalnum())
    versions = {name: SnapshotStore(spark, f"{path}/{name}").newest() for name in names}
    return {name: version for name, version in versions.items() if version}


def retry_on_conflict[Result](operation: Callable[[], Result]) -> Result:
    """Call ``operation``, retrying on ``WriteConflict`` with jittered linear backoff."""
    for attempt in range(1, _MAX_ATTEMPTS):
        try:
            return operation()
        except WriteConflict as conflict:
            log.warning("%s", conflict)
            time.sleep(random.uniform(0, 0.2 * attempt))
    return operation()


def _version_name(number: int) -> str:
    return f"v{number:08d}"


def _marker_path(number: int) -> str:
    return f"{_version_name(number)}/{_COMMIT_MARKER}"
