"""Prepare a pull as a draft for review and publish it after operator approval."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from muster.errors import EmptyPull, ListReplaced, NotPublished
from muster.operators import exclusions
from muster.plans.pull import Pull
from muster.session import run_concurrently
from muster.storage.folders import Folder
from muster.storage.lists import ListStore

log = logging.getLogger(__name__)

REVIEW_SHEET = "review_sheet"
_ROWS, _ENTRIES = "rows", "ledger_entries"
_APPROVED = "_APPROVED"


def prepare(pull: Pull) -> Draft:
    """Compute ``pull`` and stage its outputs as a draft, without modifying lists or the ledger.

    The selected shifts are written before matching starts. A pull with no shifts or candidates
    still produces a draft, which shows its shifts but cannot be approved. In both cases, the new
    draft replaces the list's previous draft.
    """
    pull.store_selection()
    metadata = {
        "pull": uuid4().hex,
        "pulled_at": pull.spec.as_of.isoformat(),
        "gives_way": str(pull.spec.exclude_active),
    }
    try:
        pull.check()
    except EmptyPull as exc:
        metadata["obstacle"] = str(exc)
        outputs = {}
    else:
        outputs = {_ROWS: pull.rows, _ENTRIES: pull.ledger_entries}
    reports = {REVIEW_SHEET: pull.review_sheet, **pull.reports()}

    def write_draft(path: str) -> None:
        write_tasks = (
            partial(df.write.parquet, f"{path}/{name}", compression="zstd")
            for name, df in (reports | outputs).items()
        )
        run_concurrently(pull.store.spark, *write_tasks)

    pull.store.drafts(pull.spec.name).publish(
        write_draft, {**metadata, "topics": " ".join(reports)}
    )
    return Draft(pull.store, pull.spec.name, metadata["pull"])


def approve(store: ListStore, name: str, draft_id: str | None = None) -> DataFrame:
    """Publish the draft of list ``name`` using only the store; see ``Draft.approve``."""
    return Draft(store, name, draft_id).approve()


class Draft:
    """The latest draft of the list ``name``. Never reads the pull's source tables.

    If ``draft_id`` is given and is not the latest draft, ``ListReplaced`` is raised. This prevents
    an operator from approving a draft that someone else prepared after their review.
    """

    def __init__(self, store: ListStore, name: str, draft_id: str | None = None):
        version = store.drafts(name).newest()
        if version is None:
            raise NotPublished(f"no pull has been prepared for the list {name}")
        self.store = store
        self.name = name
        self._path = version.path
        self.id = version.notes["pull"]
        self.as_of = datetime.fromisoformat(version.notes["pulled_at"])
        self.obstacle = version.notes.get("obstacle")
        self.topics = version.notes["topics"].split()
        self._gives_way = version.notes.get("gives_way") == str(True)
        if draft_id not in (None, self.id):
            raise ListReplaced(
                f"the newest draft of {name} is {self.id}, not {draft_id}"
            )

    def report(self, topic: str) -> DataFrame:
        """Read one of the reports in ``topics``, e.g. review sheet, coverage or excluded lists."""
        return self.store.spark.read.parquet(f"{self._path}/{topic}")

    def is_approved(self) -> bool:
        """Return whether an approval of this draft has completed."""
        return Folder(self.store.spark, self._path).has(_APPROVED)

    def overlaps(self) -> DataFrame:
        """Count the ``phones`` that each active list (``table_name``) shares with this draft.

        A draft cannot exclude lists published after it was prepared. If there are overlaps,
        prepare it again or apply a ``Settlement`` after approval to avoid texting people twice.
        """
        self._require_rows()
        states = self.report(_ENTRIES).selectExpr("state AS event_state")
        active_lists = exclusions.active_lists(
            self.store.ledger(), states, self.name, self.as_of
        )
        draft_phones = (
            exclusions.with_phone(self.report(_ROWS)).select("phone").distinct()
        )
        shared_phones = exclusions.get_listed_phones(
            self.store.cells(active_lists)
        ).join(draft_phones, "phone")
        return shared_phones.groupBy("table_name").agg(count("*").alias("phones"))

    def approve(self) -> DataFrame:
        """Publish the reports, list and ledger entries, in that order, and return the stored list.

        Idempotent: a retry resumes an interrupted approval and is otherwise a no-op, preserving
        any corrections made in between. Raises ``ListReplaced`` if this draft was published and
        a later pull has since replaced the list.
        """
        self._require_rows()
        store, name = self.store, self.name
        if store.pull_of(name) != self.id:
            if self.is_approved():
                raise ListReplaced(
                    f"this draft of {name} was published, and replaced since"
                )
            copy_tasks = (
                partial(store.report(name, t).write, self.report(t))
                for t in self.topics
            )
            run_concurrently(store.spark, *copy_tasks)
            store.put(
                name, self.report(_ROWS), self.as_of, (), self.id, self._gives_way
            )
        if not store.is_recorded(name):
            store.record(name, self.report(_ENTRIES), self.as_of, pull=self.id)
        if not self.is_approved():
            Folder(store.spark, self._path).create(_APPROVED)
            log.info("approved draft %s of list %s", self.id, name)
        return store.table(name).read()

    def _require_rows(self) -> None:
        if self.obstacle:
            raise EmptyPull(self.obstacle)
