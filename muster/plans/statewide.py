"""Publish one fixed message to everyone in the given states, without shifts, quotas or exclusions."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from muster.errors import InvalidSetting
from muster.operators import audiences
from muster.operators.blocked_names import mark_blocked
from muster.operators.messages import STATEWIDE_NAME_WIDTH, with_recipient_fields
from muster.plans.spec import StatewideSpec
from muster.sources.lookups import blocked_name_patterns
from muster.sources.tables import Sources
from muster.storage.lists import ListStore


def publish_statewide(
    sources: Sources,
    store: ListStore,
    spec: StatewideSpec,
    members: DataFrame | None = None,
) -> DataFrame:
    """Write the list, add a ledger entry for each of its states, and return the stored rows.

    Supporter messages are deduplicated and have the state in ``state``. Rows from a constituency
    or the supplied ``members`` are not deduplicated and have the state in ``state1``.
    """
    if spec.constituency is not None:
        if members is not None:
            raise InvalidSetting(
                f"pull {spec.name}: give a constituency or members, not both"
            )
        members = audiences.constituency(sources.constituents, spec.constituency)

    if members is None:
        state_column = "state"
        messages = _build_messages(
            audiences.supporters(sources, spec.voter_scores), sources, spec
        ).distinct()
    else:
        state_column = "state1"
        messages = _build_messages(
            audiences.normalize_supplied_audience(members), sources, spec
        )

    pull_id = uuid4().hex
    stored = store.put(
        spec.name,
        messages.withColumnRenamed("state", state_column),
        spec.as_of,
        pull=pull_id,
    )
    ledger_entries = stored.select(
        lit(spec.job_id).alias("job_id"),
        col(state_column).alias("state"),
        lit(spec.event_date).alias("event_date"),
    )
    store.record(spec.name, ledger_entries.distinct(), spec.as_of, pull_id)
    return stored


def _build_messages(
    audience: DataFrame, sources: Sources, spec: StatewideSpec
) -> DataFrame:
    residents = audience.filter(col("state").isin(*spec.states))
    flagged = mark_blocked(residents, blocked_name_patterns(sources.lookups))
    return with_recipient_fields(flagged, STATEWIDE_NAME_WIDTH).select(
        "external_id",
        "firstname",
        col("last_name").alias("lastname"),
        "cell",
        "zip",
        "state",
        lit(spec.link).alias("link1"),
        lit(spec.day).alias("day1"),
        lit(spec.time).alias("time1"),
    )
