"""Jobs that report on the geographic coverage of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.campaign import NOW, RULES, Campaign
from muster.reports import geography as reports

COMPARED_RADII = (10, 20, 30, 40)
SUGGESTED_SITES = 10


def request_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose requests that would match no supporters, before a pull silently drops them."""
    campaign = Campaign(spark, data_dir)
    return reports.request_diagnosis(
        campaign.sources, campaign.requested, campaign.audience
    )


def radius_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum radius at which each open shift has enough supporters for its quota."""
    campaign = Campaign(spark, data_dir)
    return reports.radius_needed(
        campaign.quotas, campaign.audience, campaign.sources.zip_pairs
    )


def approx_job_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many supporters each job would reach at several radii."""
    campaign = Campaign(spark, data_dir)
    zip_pairs = campaign.sources.zip_pairs
    return reports.estimate_job_reach(
        campaign.requested, campaign.audience, zip_pairs, COMPARED_RADII
    )


def event_deserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs whose supporters have no upcoming open shift within the default radius."""
    return _find_event_deserts(Campaign(spark, data_dir))


def new_event_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten ZIPs where new events would reach the most supporters with no nearby event."""
    campaign = Campaign(spark, data_dir)
    zip_pairs = campaign.sources.zip_pairs
    return reports.recommend_event_sites(
        _find_event_deserts(campaign), zip_pairs, RULES.radius, SUGGESTED_SITES
    )


def stale_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invitations to shifts that are no longer eligible, with the nearest open alternative."""
    campaign = Campaign(spark, data_dir)
    sources = campaign.sources
    return reports.stale_invitations(
        sources.past_lists, campaign.catalog, sources.zip_pairs, NOW, RULES.radius
    )


def _find_event_deserts(campaign: Campaign) -> DataFrame:
    zip_pairs = campaign.sources.zip_pairs
    return reports.event_deserts(
        campaign.catalog, campaign.audience, zip_pairs, NOW, RULES.radius
    )
