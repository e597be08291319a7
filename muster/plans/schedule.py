"""Run daily pulls with a weekly ask cap. Their lists exclude one another until they expire."""

from __future__ import annotations

import logging

from muster.errors import EmptyPull
from muster.plans.pull import Pull, select_audience
from muster.plans.spec import ScheduleSpec
from muster.sources.tables import Sources
from muster.storage.lists import ListStore
from muster.storage.scratch import materialize

log = logging.getLogger(__name__)


def run_schedule(
    sources: Sources, store: ListStore, schedule: ScheduleSpec
) -> list[str]:
    """Publish the daily lists sequentially and return their names.

    Days with no shifts or candidates are skipped. Each pull ignores its own list and those of
    later days, so rerunning a schedule produces the same lists.
    """
    specs, published_names = schedule.pulls(), []
    audience = materialize(select_audience(sources, specs[0]), "audience")
    for index, spec in enumerate(specs):
        later_names = [later_spec.name for later_spec in specs[index + 1 :]]
        try:
            Pull(sources, store, spec, audience=audience, later=later_names).publish()
        except EmptyPull as exc:
            log.warning("%s; going on with the next day", exc)
        else:
            published_names.append(spec.name)
    return published_names
