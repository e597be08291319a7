"""Build text message fields from shift and recipient data.

Shift fields are computed once per shift, before the join fans out to recipients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, translate, when

from muster.functions import wording as phrases
from muster.functions.clock import format_day, format_time
from muster.functions.phones import format_cell_number
from muster.functions.text import contains_ignoring_case, title_case
from muster.operators.shifts import COPY, DOWNSTREAM_IDS
from muster.operators.skew import first_per_group
from muster.settings import Wording
from muster.sources.lookups import states
from muster.sources.tables import Sources

# Maximum first name length in invitations and statewide messages.
INVITATION_NAME_WIDTH = 99
STATEWIDE_NAME_WIDTH = 25


def with_recipient_fields(
    people: DataFrame, name_width: int = INVITATION_NAME_WIDTH
) -> DataFrame:
    """Add ``firstname``, ``lastname`` and ``cell`` to audience rows from ``mark_blocked``."""
    return people.withColumns(
        {
            "firstname": phrases.greeting_name(
                col("first_name"), col("is_blocked"), name_width
            ),
            "lastname": title_case(col("last_name")),
            "cell": format_cell_number(col("phone")),
        }
    )


def with_labels(shifts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``state1``, ``day1``, ``time1``, ``city1`` and ``event_category1`` to shift rows."""
    state_names = states(lookups).toDF("event_state", "state1")
    return shifts.join(state_names, "event_state", "left").withColumns(
        {
            "day1": format_day(col("starts_at")),
            "time1": format_time(col("starts_at")),
            "city1": title_case(col("city")),
            "event_category1": phrases.category_label(col("category_title")),
        }
    )


def with_requested_copy(
    shifts: DataFrame, sources: Sources, wording: Wording = Wording()
) -> DataFrame:
    """Add ``venue1``, ``event_title1``, ``combo_meal1`` and ``link1`` from the request."""
    if wording.own_job_copy:
        shifts = _with_curated_copy(
            shifts, sources.job_requests, ["job_id", "mobilize_id"]
        )
        shifts = shifts.withColumns(
            {name: coalesce(f"curated_{name}", name) for name in ("title", "combo")}
        )
    column_map = {
        "venue1": "venue",
        "event_title1": "title",
        "combo_meal1": "combo",
        "link1": "event1_link",
    }
    with_copy = shifts.withColumns(
        {field: col(source) for field, source in column_map.items()}
    )
    return _with_overrides(with_copy, wording)


def with_generated_copy(
    shifts: DataFrame, sources: Sources, wording: Wording = Wording()
) -> DataFrame:
    """Add generated message fields and downstream IDs to shifts that have no request.

    A curated title or sentence for the event takes precedence over the generated one.
    """
    raw_venue = col("venue")
    venue = wording.clean_venue(raw_venue)
    is_decided = ~contains_ignoring_case(raw_venue, phrases.UNDECIDED_VENUE)
    sentence = when(
        is_decided, phrases.meeting_sentence(raw_venue, col("address1"), venue)
    )

    join_keys = ["event_id", "mobilize_id"]
    links = sources.shift_links.withColumnRenamed("ak_event_id", "event_id")
    with_ids = shifts.join(
        first_per_group(links, join_keys, DOWNSTREAM_IDS), join_keys, "left"
    )
    requests = sources.job_requests
    if wording.curated_job_id is not None:
        requests = requests.filter(col("job_id") == wording.curated_job_id)
    with_copy = _with_curated_copy(with_ids, requests, ["mobilize_id"]).withColumns(
        {
            "venue1": venue,
            "event_title1": coalesce("curated_title", translate("title", "!", "")),
            "combo_meal1": coalesce("curated_combo", sentence),
            "link1": phrases.event_link(col("mobilize_id")),
        }
    )
    return _with_overrides(with_copy, wording)


def _with_curated_copy(
    shifts: DataFrame, job_requests: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``curated_title`` and ``curated_combo`` from the earliest copy request per join key."""
    earliest = first_per_group(
        job_requests.filter(col("kind") == COPY), keys, ["request_id"]
    )
    curated = earliest.selectExpr(
        *keys, "ak_title AS curated_title", "combo AS curated_combo"
    )
    return shifts.join(curated, keys, "left")


def _with_overrides(shifts: DataFrame, wording: Wording) -> DataFrame:
    constants = {
        "venue1": wording.venue,
        "event_title1": wording.title,
        "combo_meal1": wording.sentence,
    }
    overrides = {
        field: lit(value) for field, value in constants.items() if value is not None
    }
    if wording.link_to_shift:
        overrides["link1"] = phrases.shift_link(col("category_name"), col("event_id"))
    return shifts.withColumns(overrides)
