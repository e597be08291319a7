"""Select shifts eligible for invitations and apply their request settings.

A *shift* (``event_id``) is one time slot. A *sign-up event* (``mobilize_id``) is a page that
offers one or more shifts. Organizers enter *requests* for either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, hour, lit, nullif

from muster.functions.capacity import default_capacity, open_places, text_quota
from muster.functions.clock import wall_clock
from muster.functions.ids import EVENT_LINK_PATTERN, extract_linked_event_ids
from muster.session import union_all
from muster.settings import DEFAULT_RADIUS, ShiftFilters
from muster.sources.lookups import categories
from muster.sources.tables import Sources

# Shifts that start outside these hours are excluded as data entry errors.
FIRST_HOUR, LAST_HOUR = 6, 21

# Request kinds: all shifts of a sign-up event, a single shift, curated message copy for an
# event, and a school whose students an event targets.
SIGNUP = "signup"
BULK = "bulk"
COPY = "copy"
SCHOOL = "school"

# Host for the relative URLs in requests and messages.
LINK_HOST = "go.example"
DOWNSTREAM_IDS = ("mobilize_timeslot_id", "van_event_van_id", "van_timeslot_id")
# Composite key of a shift selected for a pull.
SELECTION_KEY = ("event_id", "mobilize_id", "request_id")


def build_shift_catalog(sources: Sources, listed_only: bool = True) -> DataFrame:
    """Return one row per eligible shift and sign-up event, with category and default capacity.

    A shift needs a ZIP, a daytime start, a known category and a sign-up event. With
    ``listed_only`` it must also be active, approved and public.
    """
    shifts, links, lookups = sources.tables("shifts", "shift_links", "lookups")
    shifts = shifts.filter(
        col("zip").isNotNull() & hour("starts_at").between(FIRST_HOUR, LAST_HOUR)
    )
    if listed_only:
        shifts = shifts.filter("status = 'active' AND is_approved AND NOT is_private")
    return (
        shifts.withColumnsRenamed(
            {"id": "event_id", "zip": "event_zip", "state": "event_state"}
        )
        .join(categories(lookups), "campaign_id")
        .join(get_event_shift_pairs(links), "event_id")
        .withColumn("event_date", col("starts_at").cast("date"))
        .withColumn(
            "capacity", default_capacity(col("category_name"), col("max_attendees"))
        )
    )


def get_event_shift_pairs(shift_links: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``event_id`` and ``mobilize_id``."""
    return (
        shift_links.selectExpr("ak_event_id AS event_id", "mobilize_id")
        .dropna()
        .distinct()
    )


def join_requests(
    catalog: DataFrame,
    job_requests: DataFrame,
    kinds: Sequence[str] = (SIGNUP, BULK),
    default_radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Join requests to the catalog, returning one row per catalog row and matching request.

    The request overrides the shift's capacity and title, and adds radius, sentence and link.
    """
    join_keys = {
        SIGNUP: ("mobilize_id", "mobilize_id"),
        BULK: ("ak_event_id", "event_id"),
    }
    radius = coalesce(nullif("distance", lit(0)), lit(default_radius))

    def join_for_kind(kind: str) -> DataFrame:
        request_key, catalog_key = join_keys[kind]
        requests = job_requests.filter(col("kind") == kind).select(
            col(request_key).alias(catalog_key),
            col("ak_title").alias("title"),
            radius.alias("radius"),
            *(
                "request_id",
                "job_id",
                "kind",
                "priority",
                "capacity",
                "combo",
                "event1_link",
            ),
            *DOWNSTREAM_IDS,
        )
        return catalog.drop("capacity", "title").join(requests, catalog_key)

    return union_all(map(join_for_kind, kinds))


def with_default_request(
    catalog: DataFrame,
    radius: int = DEFAULT_RADIUS,
    capacity: int | None = None,
    job_id: int | None = None,
) -> DataFrame:
    """Add default request columns, as if a single request covered every catalog row."""
    return catalog.withColumns(
        {
            "request_id": lit(0).cast("bigint"),
            "job_id": lit(job_id).cast("bigint"),
            "radius": lit(radius),
            "capacity": col("capacity") if capacity is None else lit(capacity),
        }
    )


def apply_filters(
    shifts: DataFrame, filters: ShiftFilters, as_of: datetime
) -> DataFrame:
    """Return the shifts that match all ``filters`` for a pull run at ``as_of``."""
    for condition in _build_filter_conditions(filters, as_of):
        shifts = shifts.filter(condition)
    for column, ids in _get_allowed_values(filters).items():
        if isinstance(ids, DataFrame):
            shifts = shifts.join(ids.toDF(column).distinct(), column, "left_semi")
    return shifts


def _build_filter_conditions(
    filters: ShiftFilters, as_of: datetime
) -> Iterator[Column]:
    if filters.date_range:
        start, end = (
            wall_clock(as_of + timedelta(days)) for days in filters.date_range
        )
        yield col("starts_at").between(start, end)
    if filters.date_abs:
        yield col("event_date").between(*filters.date_abs)
    if filters.campaign_name:
        yield col("category_name") == filters.campaign_name
    if filters.state_eq:
        yield col("event_state") == filters.state_eq
    if filters.state_not_in is not None:
        yield col("event_state").isNotNull() & ~col("event_state").isin(
            *filters.state_not_in
        )
    if filters.priority_not_in is not None:
        yield col("priority").isNull() | ~col("priority").isin(*filters.priority_not_in)
    for column, values in _get_allowed_values(filters).items():
        if isinstance(values, tuple):
            yield col(column).isin(*values)


def _get_allowed_values(filters: ShiftFilters) -> dict[str, tuple | DataFrame | None]:
    return {
        "campaign_id": filters.campaign_id_in,
        "event_state": filters.state_in,
        "event_id": filters.ak_id_in,
        "mobilize_id": filters.mob_id_in,
        "job_id": filters.job_id_in,
        "request_id": filters.req_id_in,
        "priority": filters.priority_in,
    }


def compute_shift_quotas(shifts: DataFrame, rate: Decimal) -> DataFrame:
    """Compute ``open_places`` and text ``quota`` per shift, taking the maximum across requests."""
    places = shifts.groupBy("event_id", "event_zip").agg(
        F.max(open_places()).alias("open_places")
    )
    return places.withColumn("quota", text_quota(col("open_places"), rate))


def filter_upcoming(shifts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the shifts that start after ``as_of``."""
    return shifts.filter(col("starts_at") > wall_clock(as_of))


def get_pending_requests(job_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest sign-up request per job and event, for jobs not yet pulled."""
    latest_requests = (
        job_requests.filter(col("kind") == SIGNUP)
        .groupBy("job_id", "mobilize_id")
        .agg(F.max("request_id").alias("request_id"))
        .join(ledger.select("job_id").distinct(), "job_id", "left_anti")
    )
    return job_requests.join(latest_requests, "request_id", "left_semi")


def get_signup_requests(
    job_requests: DataFrame, job_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return sign-up requests as entered, with full links, optionally filtered by ``job_ids``."""
    if job_ids is not None:
        job_requests = job_requests.filter(col("job_id").isin(*job_ids))
    return job_requests.filter(col("kind") == SIGNUP).select(
        "job_id",
        "request_id",
        "mobilize_id",
        "distance",
        "capacity",
        "earliest",
        "latest",
        col("ak_title").alias("title"),
        "combo",
        concat(lit(LINK_HOST), "event1_link").alias("link"),
    )


def get_school_mapping(job_requests: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``mobilize_id`` and ``school_name`` from school requests."""
    requests = job_requests.filter(
        (col("kind") == SCHOOL) & col("mobilize_id").isNotNull()
    )
    return requests.select("mobilize_id", "school_name").distinct()


def pasted_event_ids(
    df: DataFrame,
    column: str,
    keep: Sequence[str] = (),
    pattern: str = EVENT_LINK_PATTERN,
) -> DataFrame:
    """Extract one ``mobilize_id`` row per link in a free-text column, with the ``keep`` columns."""
    ids = explode(extract_linked_event_ids(col(column), pattern))
    return df.select(*keep, ids.alias("mobilize_id"))
