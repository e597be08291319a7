"""Run pulls in priority order, allocating people to the highest-priority events first."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from enum import Enum, auto

from pyspark.sql import DataFrame

from muster.errors import EmptyPull, InvalidSetting
from muster.plans.pull import Pull, select_audience
from muster.plans.spec import PullSpec
from muster.sources.tables import Sources
from muster.storage.lists import ListStore

log = logging.getLogger(__name__)


class PullStatus(Enum):
    """Status of a single pull in a cascade."""

    EMPTY = auto()
    STORED = auto()
    PUBLISHED = auto()


def run_cascade(
    sources: Sources, store: ListStore, specs: Sequence[PullSpec], resume: bool = True
) -> list[str]:
    """Publish ``specs`` in order and return the names of the non-empty lists.

    Each pull excludes the stored lists of earlier pulls. With ``resume``, stored output from
    pulls with the same name and ``as_of`` is reused, so rerunning an interrupted cascade
    completes it with its original audience.
    """
    steps = cascade_steps(sources, store, specs, resume)
    return [name for name, status in steps if status is PullStatus.PUBLISHED]


def cascade_steps(
    sources: Sources, store: ListStore, specs: Sequence[PullSpec], resume: bool = True
) -> Iterator[tuple[str, PullStatus]]:
    """Run a cascade one write at a time, yielding each list's name and status.

    A caller may stop after any step; the store holds all the state needed to resume.
    """
    if len({spec.name for spec in specs}) != len(specs):
        raise InvalidSetting("the pulls of a cascade need different list names")
    published: list[str] = []
    audience_cache: dict[tuple, DataFrame] = {}
    for index, spec in enumerate(specs):
        # Building an audience scans the largest tables, so each is built only once. It is
        # checkpointed with the first list that needs it so that a resumed run can reuse it.
        key = (spec.audience.name, spec.voter_scores, spec.constituency)
        checkpoint = store.report(spec.name, "audience")
        metadata = {"audience": ascii(key), "pulled_at": spec.as_of.isoformat()}
        if resume and store.is_stored(spec.name, spec.as_of, after=published):
            pull = Pull(sources, store, spec)
            if checkpoint.exists() and metadata.items() <= checkpoint.notes().items():
                audience_cache.setdefault(key, checkpoint.read())
        else:
            if key not in audience_cache:
                audience_cache[key] = checkpoint.write(
                    select_audience(sources, spec), metadata
                )
            later = [other.name for other in specs[index + 1 :]]
            pull = Pull(
                sources,
                store,
                spec,
                audience=audience_cache[key],
                earlier=published,
                later=later,
            )
            try:
                pull.store_list()
            except EmptyPull as exc:
                log.warning("%s; going on with the next pull", exc)
                yield spec.name, PullStatus.EMPTY
                continue
            # Stored output of later pulls was built without this list and must be recomputed.
            resume = False
            yield spec.name, PullStatus.STORED

        if not (resume and store.is_recorded(spec.name)):
            pull.record()
        published.append(spec.name)
        yield spec.name, PullStatus.PUBLISHED
