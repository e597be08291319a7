"""Readers and writers that preserve field values in the texting tool's CSV dialect."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_replace,
    struct,
    substring,
    to_csv,
    when,
)

from muster.errors import InvalidSetting
from muster.sources.schemas import Schema, to_ddl
from muster.storage.folders import Folder
from muster.storage.snapshots import SnapshotStore

# UTF-8, commas, doubled quotes and no trimming. Nulls and empty strings both become empty fields.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n", "emptyValue": ""}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "multiLine": "true",
}
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})++)?\z"
ARCHIVE_SUFFIX = "_superseded"


def write_csv(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new ``path`` as CSV files with headers.

    ``folders`` lists the partition columns, which do not appear inside the files.
    """
    rows.write.partitionBy(*folders).options(**_WRITE_OPTIONS).csv(path, header=True)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read CSV files using ``schema``, failing on a malformed record or a mismatched header."""
    return spark.read.options(**{**_READ_OPTIONS, **options}).csv(
        path, to_ddl(schema), header=True
    )


def read_large_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read like ``read_csv``, but add a ``file`` column and split large files across tasks.

    A first pass finds the files that contain multiline fields. An input split could start
    inside such a field, so only those files are read unsplit, in ``multiLine`` mode.
    """
    file_path = col("_metadata.file_path")
    partial_records = spark.read.text(path).filter(
        ~col("value").rlike(_COMPLETE_RECORD_PATTERN)
    )
    multiline_files = [
        name for (name,) in partial_records.select(file_path).distinct().collect()
    ]

    def read_files(file_filter: Column, multiline: bool) -> DataFrame:
        # Spark pushes the path filter down to the file listing, so other files are not opened.
        rows = read_csv(spark, path, schema, multiLine=str(multiline)).filter(
            file_filter
        )
        return rows.withColumn("file", file_path)

    is_multiline = file_path.isin(multiline_files)
    return read_files(~is_multiline, False).unionByName(read_files(is_multiline, True))


def header_bytes(columns: Sequence[str]) -> int:
    """Return the size of the header line in bytes, including the newline."""
    return len(",".join(columns).encode()) + 1


def record_bytes(columns: Sequence[str]) -> Column:
    """Return each row's size in bytes as written by ``write_csv``, including the newline."""
    return octet_length(to_csv(struct(*columns), _WRITE_OPTIONS)).cast("bigint") + 1


def safe_folder_name(value: Column) -> Column:
    """Return ``value`` if it is a safe folder name, otherwise a sanitized prefix plus a hash.

    Nulls and empty strings both map to ``(none)``.
    """
    sanitized_prefix = substring(regexp_replace(value, "[^A-Za-z0-9_-]", "_"), 1, 60)
    return (
        when(value.isNull() | (value == ""), "(none)")
        .when(value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_. -]{0,199}\z"), value)
        .otherwise(concat(sanitized_prefix, lit("~"), md5(value)))
    )


def resolve_archive_path(
    spark: SparkSession, folder: str, archive: str | None = None
) -> str:
    """Return the archive path for ``folder``: ``archive`` if given, else ``<folder>_superseded``.

    Raises ``InvalidSetting`` if the archive is inside ``folder`` or on a different file system.
    """
    archive = (archive or f"{folder.rstrip('/')}{ARCHIVE_SUFFIX}").rstrip("/")
    export_folder = Folder(spark, folder)
    archive_folder = Folder(spark, archive)
    if export_folder.holds(archive_folder) or not export_folder.shares_storage_with(
        archive_folder
    ):
        raise InvalidSetting(
            f"the archive {archive} must lie outside {folder}, on its file system"
        )
    return archive


class CsvExport(SnapshotStore):
    """A folder holding only the current export, so uploading all of it sends no duplicate texts.

    Once a new export is committed, earlier ones are moved unchanged to ``archive``, under this
    folder's name and a timestamp, as an audit trail of what may already have been sent. Output
    from an export that fails or loses a concurrent write conflict is archived too. Nothing is
    deleted, and unrelated files are left in place. New exports are published with ``notes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: str | None = None,
        notes: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self._notes = notes
        self.archive = f"{resolve_archive_path(spark, path, archive)}/{posixpath.basename(self.path)}"
        resolve_archive_path(spark, path, self.archive)

    def write(self, rows: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
        """Replace the export with ``rows`` and return them as read back from the files."""
        staged_paths = []

        def write_version(target_path: str) -> None:
            staged_paths.append(target_path)
            write_csv(rows, target_path, folders)

        try:
            path = self.publish(write_version, self._notes, based_on=self.number())
        except Exception:
            self._move_to_archive(staged_paths, "unfinished")
            raise
        self._move_to_archive(self.superseded(), "replaced")
        return read_csv(self.spark, path, dict(rows.dtypes), lineSep="\n")

    def _move_to_archive(self, versions: Sequence[str], reason: str) -> None:
        archive_folder = Folder(
            self.spark, f"{self.archive}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{reason}"
        )
        for name in filter(self._folder.has, map(posixpath.basename, versions)):
            self._folder.move(name, archive_folder)
