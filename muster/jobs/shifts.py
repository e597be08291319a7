"""Jobs that preview shifts and requests before a pull."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from muster.jobs.campaign import FOCUS_STATES, NOW, RULES, Campaign
from muster.operators.messages import with_generated_copy, with_labels
from muster.operators.shifts import (
    BULK,
    DOWNSTREAM_IDS,
    SIGNUP,
    apply_filters,
    get_signup_requests,
    pasted_event_ids,
    get_pending_requests,
    join_requests,
)
from muster.operators.venues import canonical_venues
from muster.session import union_all
from muster.settings import ShiftFilters
from muster.sources.lookups import categories
from muster.sources.tables import Sources
from muster.storage.scratch import materialize


def eligible_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts eligible for invitations, with their sign-up event and default capacity."""
    return Campaign(spark, data_dir).catalog.select(
        "event_id",
        "mobilize_id",
        "category_name",
        "event_zip",
        "event_state",
        "starts_at",
        "attendee_count",
        "capacity",
    )


def requested_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request into the eligible shifts it covers, with radius and capacity."""
    return Campaign(spark, data_dir).requested.select(
        "event_id",
        "mobilize_id",
        "request_id",
        "job_id",
        "kind",
        "radius",
        "capacity",
        "attendee_count",
        "event_zip",
        "event_state",
        "starts_at",
    )


def merged_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event sheet for a merged pull, deduplicating equivalent requests."""
    event_sheet = Campaign(spark, data_dir).requested.selectExpr(
        "event_id",
        "mobilize_id",
        "category_title AS event_category",
        "category_name AS event_category_name",
        "title AS event_title",
        "city AS event_city",
        "event_zip",
        "event_state",
        "address1",
        "venue",
        "event_date",
        "status",
        "campaign_id",
        "radius",
        "capacity",
        "combo",
        "event1_link AS event_link",
        "van_event_van_id",
        "mobilize_timeslot_id",
        "van_timeslot_id",
        "attendee_count",
        "starts_at AS event_start",
        "job_id",
    )
    return event_sheet.distinct()


def filtered_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible shifts that match each sample filter, alone and in combination."""
    campaign = Campaign(spark, data_dir)
    bulk_requests = campaign.sources.job_requests.filter(col("kind") == BULK)
    sample_filters = {
        "date_range": (1, 7),
        "date_abs": (20200219, "20200225"),
        "campaign_id_in": (11, 15, 17),
        "campaign_name": "debate-watch-party",
        "state_in": FOCUS_STATES,
        "state_not_in": FOCUS_STATES,
        "state_eq": "DU",
        "ak_id_in": bulk_requests.select("ak_event_id"),
        "mob_id_in": campaign.pasted_ids,
    }
    filter_sets = {name: {name: value} for name, value in sample_filters.items()}
    combined_names = ("date_range", "state_in", "mob_id_in")
    filter_sets["combined"] = {name: sample_filters[name] for name in combined_names}

    catalog = materialize(campaign.catalog, "catalog")
    filtered_dfs = (
        apply_filters(catalog, ShiftFilters.of(filters), NOW).select(
            lit(name).alias("filter_name"), "event_id", "mobilize_id"
        )
        for name, filters in filter_sets.items()
    )
    return union_all(filtered_dfs)


def pending_job_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts for jobs not yet pulled, using the latest request per job and event."""
    campaign = Campaign(spark, data_dir)
    requests = get_pending_requests(
        campaign.sources.job_requests, campaign.sources.ledger
    )
    return join_requests(campaign.catalog, requests, [SIGNUP], RULES.radius).select(
        "job_id",
        "request_id",
        "event_id",
        "mobilize_id",
        "radius",
        "capacity",
        "event_state",
        "starts_at",
    )


def request_listing(
    spark: SparkSession, data_dir: str, job_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return sign-up requests as entered, with full links, optionally filtered by ``job_ids``."""
    return get_signup_requests(
        Sources.from_folder(spark, data_dir).job_requests, job_ids
    )


def extract_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links to each sign-up event in each request's notes and flag events that exist."""
    sources = Sources.from_folder(spark, data_dir)
    known_ids = sources.shift_links.select(
        "mobilize_id", lit(True).alias("known")
    ).distinct()
    return (
        pasted_event_ids(sources.job_requests, "notes", keep=["request_id"])
        .groupBy("request_id", "mobilize_id")
        .agg(count("*").alias("mentions"))
        .join(known_ids, "mobilize_id", "left")
        .select("request_id", "mobilize_id", "mentions", "known")
        .fillna(False)
    )


def shift_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each shift's state, day, time, city and category for use in messages."""
    sources = Sources.from_folder(spark, data_dir)
    shifts = sources.shifts.withColumnsRenamed(
        {"id": "event_id", "state": "event_state"}
    )
    shifts = shifts.join(categories(sources.lookups), "campaign_id", "left")
    labelled_shifts = with_labels(shifts, sources.lookups)
    return labelled_shifts.select(
        "event_id", "state1", "day1", "time1", "city1", "event_category1"
    )


def shift_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each eligible shift's venue, title, meeting sentence and link, ignoring requests."""
    campaign = Campaign(spark, data_dir)
    return with_generated_copy(campaign.catalog, campaign.sources).select(
        "event_id",
        "mobilize_id",
        "venue1",
        "event_title1",
        "combo_meal1",
        "link1",
        *DOWNSTREAM_IDS,
    )


def venue_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's canonical venue name, or the reason it has none."""
    return canonical_venues(Sources.from_folder(spark, data_dir).shifts)
