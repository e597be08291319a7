"""Export a store's lists and keep the exports in sync with them.

Each export's metadata records its source list version and how it was split. After a correction, a
withdrawal or another pull, stale exports that would text the wrong people can be detected from the
metadata alone and regenerated with the same settings.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from muster.errors import InvalidSetting
from muster.plans import exports
from muster.session import run_concurrently
from muster.settings import DEFAULT_SEED
from muster.sources.tables import Sources
from muster.storage.csv_files import CsvExport, resolve_archive_path
from muster.storage.lists import ListStore
from muster.storage.snapshots import SnapshotStore, Version

log = logging.getLogger(__name__)

SPLIT_MODES = ("list", "city", "day", "size")


@dataclass(frozen=True)
class ExportSpec:
    """Settings for exporting a published list.

    Attributes:
        by: One of ``SPLIT_MODES``: unsplit, by event city, by event day or by file size.
        cuts: Zero-based indices of the event days that start a new batch.
        limit: Maximum file size in bytes when splitting by size.
        seed: Random seed for the row order.
        archive: Directory that the previous export is moved to.
    """

    by: str = "list"
    cuts: Sequence[int] = ()
    limit: int = exports.UPLOAD_LIMIT
    seed: int = DEFAULT_SEED
    archive: str | None = None

    def __post_init__(self) -> None:
        if self.by not in SPLIT_MODES:
            raise InvalidSetting(
                f"an export is split by one of {SPLIT_MODES}, not by {self.by!r}"
            )


@dataclass(frozen=True)
class Upload:
    """Export result: the ``rows`` read back and, when split by day, the omitted ``undated`` rows."""

    rows: DataFrame
    undated: DataFrame | None = None


def export_list(
    sources: Sources, store: ListStore, name: str, spec: ExportSpec = ExportSpec()
) -> Upload:
    """Export the published list ``name``, replacing any previous export."""
    table = store.table(name)
    version = table.current()
    stored = table.read(version)
    if spec.by in ("city", "day") and "ak_event_id" not in stored.columns:
        raise InvalidSetting(f"{name} has no events to split by {spec.by}")
    metadata = {
        "list_version": str(version.number),
        "spec": json.dumps(asdict(spec), default=list),
    }
    archive_path = resolve_archive_path(store.spark, store.exports_root, spec.archive)
    target = CsvExport(store.spark, store.export_path(name), archive_path, metadata)

    rows = exports.as_list_rows(stored, name)
    columns = stored.columns
    match spec.by:
        case "city":
            return Upload(exports.export_by_city(rows, target, columns, spec.seed))
        case "day":
            dated = exports.with_event_dates(rows, sources.shifts)
            batches = exports.assign_day_batches(dated, spec.cuts)
            written = exports.export_by_day(dated, target, columns, batches, spec.seed)
            return Upload(written, exports.undated_rows(dated))
        case "size":
            return Upload(
                exports.export_by_size(rows, target, columns, spec.limit, spec.seed)
            )
        case _:
            return Upload(exports.export_by_list(rows, target, columns, spec.seed))


def outdated_exports(store: ListStore, names: Sequence[str] | None = None) -> list[str]:
    """Return the lists in ``names`` (default: all) that have changed since their last export.

    An export with no recorded list version is considered outdated. Only metadata is read.
    """
    return list(_find_outdated_versions(store, names))


def refresh_exports(
    sources: Sources, store: ListStore, names: Sequence[str] | None = None
) -> dict[str, Upload]:
    """Regenerate the ``outdated_exports`` from their recorded specs and return the results.

    An export with no recorded spec is skipped and remains outdated.
    """
    specs = {
        name: ExportSpec(**json.loads(export_version.notes["spec"]))
        for name, export_version in _find_outdated_versions(store, names).items()
        if "spec" in export_version.notes
    }
    tasks = (
        partial(export_list, sources, store, name, spec) for name, spec in specs.items()
    )
    uploads = dict(zip(specs, run_concurrently(store.spark, *tasks)))
    log.info("exported again: %s", ", ".join(uploads) or "nothing")
    return uploads


def _find_outdated_versions(
    store: ListStore, names: Sequence[str] | None
) -> dict[str, Version]:
    outdated = {}
    for name in store.names() if names is None else names:
        list_version = store.table(name).current()
        export_version = SnapshotStore(store.spark, store.export_path(name)).newest()
        if export_version and export_version.notes.get("list_version") != str(
            list_version.number
        ):
            outdated[name] = export_version
    return outdated
