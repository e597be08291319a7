"""Jobs that allocate supporters without publishing, and reports on the main allocation."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.campaign import NOW, RULES, Campaign, resolve_output_folder
from muster.operators import audiences, exclusions
from muster.operators.allocation import (
    get_allowed_pairs,
    first_fit,
    select_nearest_people,
)
from muster.operators.matching import match_by_radius_or_school
from muster.operators.max_fill import find_max_assignment
from muster.operators.shifts import (
    get_school_mapping,
    filter_upcoming,
    with_default_request,
)
from muster.operators.skew import find_hot_groups, salted_join
from muster.operators.strict_quota import fill_nearest_first
from muster.plans.repull import ASSIGNMENT_COLUMNS, diff_assignments, merge_changes
from muster.reports import allocation as reports
from muster.session import run_concurrently
from muster.storage.scratch import materialize
from muster.storage.snapshots import StoredTable

SWEPT_RATES = tuple(map(Decimal, ("0.005", "0.01", "0.02", "0.07", "0.5")))
_PLACEMENT = (
    "external_id",
    "event_id",
    "mobilize_id",
    "request_id",
    "phone",
    "distance",
    "proximity_rank",
    "queue_position",
)


def radius_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each supporter's in-range requested events by distance, sampling one shift per event."""
    candidates = Campaign(spark, data_dir).matching().candidates
    return candidates.select(
        "external_id",
        "mobilize_id",
        "event_id",
        "request_id",
        "phone",
        "zip",
        "distance",
        "capacity",
        "attendee_count",
        "proximity_rank",
    )


def student_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match students to campus events near their home or at their school, ranked by distance."""
    campaign = Campaign(spark, data_dir)
    sources = campaign.sources
    schools = get_school_mapping(sources.job_requests)
    shifts = with_default_request(campaign.catalog, RULES.radius)
    matching = match_by_radius_or_school(
        audiences.students(sources), shifts, schools, sources.zip_pairs, RULES
    )
    return matching.candidates.select(
        "external_id",
        "mobilize_id",
        "event_id",
        "phone",
        "zip",
        "distance",
        "proximity_rank",
    )


def nearest_people_per_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's 999 nearest candidates, who would be assigned to it if it were pinned."""
    return select_nearest_people(Campaign(spark, data_dir).candidates()).select(
        "event_id",
        "user_rank_for_event",
        "external_id",
        "mobilize_id",
        "distance",
        "proximity_rank",
    )


def first_fit_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supporter to the closest of their five nearest shifts that is under quota."""
    return Campaign(spark, data_dir).assignment().select(*_PLACEMENT)


def same_state_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate supporters only to shifts in their own state."""
    rules = replace(RULES, same_state=True)
    return (
        Campaign(spark, data_dir).assignment(rules=rules).select(*_PLACEMENT, "state")
    )


def frequency_capped_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate supporters with a frequency cap of two asks per phone within a week."""
    campaign = Campaign(spark, data_dir)
    audience, recent_asks = run_concurrently(
        spark,
        lambda: materialize(campaign.audience, "audience"),
        lambda: materialize(
            exclusions.recent_asks(campaign.sources.past_lists, NOW), "asks"
        ),
    )
    assignment = campaign.assignment(
        audience=exclusions.apply_ask_cap(audience, recent_asks)
    )
    with_ask_counts = assignment.join(recent_asks, "phone", "left").fillna(
        0, ["recent_asks"]
    )
    return with_ask_counts.select(*_PLACEMENT, "recent_asks")


def strict_quota_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate nearest first, filling shifts where candidates remain without exceeding quotas."""
    campaign = Campaign(spark, data_dir)
    capacities = campaign.quotas.withColumnRenamed("quota", "room")
    return fill_nearest_first(_get_eligible_pairs(campaign), capacities).drop("weight")


def max_fill_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign as many supporters as the quotas allow."""
    campaign = Campaign(spark, data_dir)
    return find_max_assignment(_get_eligible_pairs(campaign), campaign.quotas)


def repull_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reallocate without past shifts and merge only the changed rows into the stored assignment."""
    campaign = Campaign(spark, data_dir)
    audience = materialize(campaign.audience, "audience")
    requested_shifts = campaign.stored_shifts
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/assignment")

    def assign(shifts: DataFrame) -> DataFrame:
        return campaign.assignment(audience=audience, shifts=shifts).select(
            *ASSIGNMENT_COLUMNS
        )

    old_assignment, new_assignment = run_concurrently(
        spark,
        lambda: table.write(assign(requested_shifts)),
        lambda: assign(filter_upcoming(requested_shifts, NOW)),
    )
    changes = materialize(diff_assignments(old_assignment, new_assignment), "changes")
    merge_changes(table, changes)
    return changes


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested shift has enough candidates and how many were assigned."""
    campaign = Campaign(spark, data_dir)
    candidates = campaign.candidates()
    assignment = first_fit(candidates, RULES)
    return reports.coverage(candidates, assignment, campaign.stored_shifts, RULES.rate)


def shift_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested shifts are over quota, under quota or have no candidates."""
    campaign = Campaign(spark, data_dir)
    candidates = campaign.candidates()
    return reports.summarize_shift_fill(
        candidates, first_fit(candidates, RULES), campaign.quotas
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per stage of the main pull and whether an empty stage would abort it."""
    campaign = Campaign(spark, data_dir)
    audience, shifts = run_concurrently(
        spark,
        lambda: materialize(campaign.audience, "audience"),
        lambda: campaign.stored_shifts,
    )
    candidates = campaign.candidates(audience=audience)
    assignment = first_fit(candidates, RULES)
    return reports.stage_counts(
        campaign.sources, shifts, audience, candidates, assignment
    )


def audience_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the main pull did or did not invite each supporter."""
    campaign = Campaign(spark, data_dir)
    audience = materialize(campaign.audience, "audience")
    candidates = campaign.candidates(audience=audience)
    assignment = first_fit(candidates, RULES)
    return reports.audience_outcomes(audience, candidates, assignment, RULES.depth)


def acceptance_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare list size and travel distance across several assumed acceptance rates."""
    candidates = Campaign(spark, data_dir).candidates(nearest_only=True)
    return reports.rate_sweep(candidates, SWEPT_RATES, RULES.depth)


def turnout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up texts, expected sign-ups and travel distance by state, category and day."""
    return reports.turnout_rollup(
        _get_enriched_assignments(Campaign(spark, data_dir)), RULES.rate
    )


def approx_travel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of invitee travel distance per state and category."""
    return reports.travel_quantiles(
        _get_enriched_assignments(Campaign(spark, data_dir))
    )


def competing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of sign-up events that share candidates, and which event they are assigned."""
    return reports.competing_events(
        Campaign(spark, data_dir).candidates(nearest_only=True), RULES
    )


def independent_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events into groups with disjoint supporters so each can be re-pulled independently."""
    return reports.independent_event_groups(Campaign(spark, data_dir).candidates())


def _get_eligible_pairs(campaign: Campaign) -> DataFrame:
    """Return the supporter-shift pairs for each supporter's nearest events."""
    return get_allowed_pairs(
        campaign.matching(nearest_only=True).candidates, RULES.depth
    )


def _get_enriched_assignments(campaign: Campaign) -> DataFrame:
    """Enrich the main assignment with each shift's state, category and date."""
    candidates = campaign.candidates(nearest_only=True)
    details = campaign.catalog.select(
        "event_id", "event_state", "category_name", "event_date"
    )
    hot_keys = find_hot_groups(candidates, ["event_id"])
    return salted_join(
        first_fit(candidates, RULES), details.distinct(), ["event_id"], hot=hot_keys
    )
