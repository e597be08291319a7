"""Jobs that build audiences and run data quality checks on person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.campaign import Campaign, resolve_output_folder
from muster.operators import audiences, identity
from muster.operators.blocked_names import mark_blocked
from muster.operators.exclusions import with_phone
from muster.operators.messages import with_recipient_fields
from muster.operators.shifts import get_school_mapping
from muster.reports import people as reports
from muster.sources.lookups import blocked_name_patterns
from muster.sources.tables import Sources
from muster.sources.validation import validate
from muster.storage.scratch import materialize

# Fields prone to placeholder values, and the frequency threshold for reporting a value.
PLACEHOLDER_FIELDS = (
    "accounts.zip",
    "contacts.voter_zip",
    "contacts.actionkit_id",
    "phones.phone",
)
PLACEHOLDER_SHARE = 0.0045


def supporter_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account holders and supportive voters, each with their best cell phone."""
    return audiences.supporters(Sources.from_folder(spark, data_dir))


def constituency_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the audiences supplied by outreach teams to the standard schema."""
    constituents = Sources.from_folder(spark, data_dir).constituents
    return audiences.members(constituents, keep=["constituency"])


def student_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine known students, school rosters and app users, excluding opposed roster students."""
    return audiences.students(Sources.from_folder(spark, data_dir))


def recipient_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supporter's greeting name, last name and dialable phone number."""
    campaign = Campaign(spark, data_dir)
    patterns = blocked_name_patterns(campaign.sources.lookups)
    recipients = with_recipient_fields(mark_blocked(campaign.audience, patterns))
    return recipients.select("external_id", "firstname", "lastname", "cell", "zip")


def blocked_name_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the supporters matching each blocked-name pattern."""
    campaign = Campaign(spark, data_dir)
    audience = materialize(
        campaign.audience.select("external_id", "first_name"), "audience"
    )
    return reports.blocked_name_hits(
        audience, blocked_name_patterns(campaign.sources.lookups)
    )


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones shared by multiple supporters, which one pull could text more than once."""
    return reports.shared_phones(Campaign(spark, data_dir).audience)


def opposed_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people included in the audience even though their latest response was opposed."""
    campaign = Campaign(spark, data_dir)
    return reports.opposed_supporters(campaign.audience, campaign.sources.contacts)


def remaining_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the supporters per state who are not on any active or do-not-text list."""
    campaign = Campaign(spark, data_dir)
    audience = materialize(
        campaign.audience.select("external_id", "phone", "state"), "audience"
    )
    return reports.remaining_audience(audience, with_phone(campaign.excluded_rows))


def repairable_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs that exclude supporters from every pull only because of formatting errors."""
    campaign = Campaign(spark, data_dir)
    return reports.repairable_zips(campaign.audience, campaign.sources.zip_pairs)


def school_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student matches and near misses for each mapped school name."""
    sources = Sources.from_folder(spark, data_dir)
    schools = get_school_mapping(sources.job_requests)
    return reports.school_mapping_check(schools, audiences.students(sources))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts and voters by shared phones so that each household is texted once."""
    return identity.cluster_by_phone(Sources.from_folder(spark, data_dir).phones)


def fuzzy_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution to group account, voter, constituent and student IDs by person."""
    return identity.resolve_identities(Sources.from_folder(spark, data_dir))


def pledge_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match paper pledge cards to existing person records and identify new people."""
    return identity.match_pledge_cards(Sources.from_folder(spark, data_dir))


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency default ZIPs, placeholder phones and shared accounts."""
    sources = Sources.from_folder(spark, data_dir)
    values_by_field = {}
    for field in PLACEHOLDER_FIELDS:
        table, column = field.split(".")
        values_by_field[field] = sources.table(table).select(column)
    return reports.find_frequent_values(values_by_field, PLACEHOLDER_SHARE)


def validate_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine source rows that cannot be matched or texted, and count them per rule."""
    return validate(
        Sources.from_folder(spark, data_dir), resolve_output_folder(spark, output)
    )
