"""Texting audiences: supporters, members of supplied audiences, and students.

Every audience has the columns of ``schemas.AUDIENCE_SCHEMA``. A person (``external_id``) may have
multiple rows, one per known phone, address or name spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    translate,
)

from muster.functions import ids
from muster.functions.phones import parse_ten_digits
from muster.functions.support import SUPPORTIVE_SCORES, is_opposed, is_supportive
from muster.functions.text import title_case
from muster.operators.skew import first_per_group, salted_join
from muster.sources.schemas import (
    AUDIENCE_SCHEMA,
    MEMBERS,
    STUDENT_AUDIENCE_SCHEMA,
    conform_to_schema,
)
from muster.sources.tables import Sources

STUDENT_CONSTITUENCY = "student"


def supporters(
    sources: Sources, voter_scores: Sequence[int] = SUPPORTIVE_SCORES
) -> DataFrame:
    """Return account holders who have not declined, plus voters with a score in ``voter_scores``.

    Both sides are deduplicated and their ids are disjoint, so the union needs no extra shuffle.
    """
    accounts, contacts, phones = sources.tables("accounts", "contacts", "phones")
    accounts = accounts.withColumnRenamed("id", "actionkit_id")
    account_phones = get_account_phones(
        welcoming(accounts, get_account_support_status(contacts)), phones
    )
    cell_phones = get_best_cell_phones(phones, "person_id")
    return deduplicate_by_phone(account_phones).unionByName(
        build_voter_audience(contacts, cell_phones, voter_scores)
    )


def get_account_support_status(contacts: DataFrame) -> DataFrame:
    """Flag each contacted account as ``welcoming`` if any contact was supportive or unscored."""
    any_supportive_or_unscored = bool_or(is_supportive() | col("support_int").isNull())
    account_contacts = contacts.filter(col("actionkit_id").isNotNull())
    return account_contacts.groupBy("actionkit_id").agg(
        any_supportive_or_unscored.alias("welcoming")
    )


def welcoming(accounts: DataFrame, support_status: DataFrame) -> DataFrame:
    """Keep rows whose ``actionkit_id`` was never contacted or is flagged as ``welcoming``."""
    return accounts.join(
        support_status.filter(~col("welcoming")), "actionkit_id", "left_anti"
    )


def get_best_cell_phones(phones: DataFrame, id_col: str) -> DataFrame:
    """Return rank-1 phones by ``id_col`` (``actionkit_id`` or ``person_id``), with duplicates."""
    return phones.filter(f"cell_rank_for_person = 1 AND {id_col} IS NOT NULL").select(
        id_col, "phone"
    )


def get_account_phones(accounts: DataFrame, phones: DataFrame) -> DataFrame:
    """Join ``accounts`` to their rank-1 cell phones, renaming ``id`` to ``actionkit_id``."""
    cell_phones = get_best_cell_phones(phones, "actionkit_id")
    return salted_join(
        cell_phones, accounts.withColumnRenamed("id", "actionkit_id"), ["actionkit_id"]
    )


def newest_owner_order() -> list[Column]:
    """Return the sort order for accounts that share a phone: newest first, then highest id."""
    return [desc_nulls_last("created_at"), desc("actionkit_id")]


def deduplicate_by_phone(account_phones: DataFrame) -> DataFrame:
    """Return one audience row per phone, keeping the most recently created account."""
    return (
        first_per_group(account_phones, ["phone"], newest_owner_order())
        .withColumn("external_id", ids.external_id(ids.ACCOUNT_PREFIX, "actionkit_id"))
        .select(*AUDIENCE_SCHEMA)
    )


def build_voter_audience(
    contacts: DataFrame,
    cell_phones: DataFrame,
    scores: Sequence[int] = SUPPORTIVE_SCORES,
) -> DataFrame:
    """Build an audience of uniquely identified voters with no account and a score in ``scores``."""
    voter_contacts = contacts.filter(
        col("actionkit_id").isNull()
        & col("unique_id_flag")
        & col("support_int").isin(*scores)
    )
    return (
        select_voter_details(voter_contacts)
        .distinct()
        .join(cell_phones.distinct(), "person_id")
        .withColumn("external_id", ids.external_id(ids.VOTER_PREFIX, "person_id"))
        .select(*AUDIENCE_SCHEMA)
    )


def select_voter_details(contacts: DataFrame) -> DataFrame:
    """Select each contact's name and address columns, renamed to match the audience schema."""
    return contacts.selectExpr(
        "person_id",
        "contact_first_name AS first_name",
        "contact_last_name AS last_name",
        "voter_zip AS zip",
        "voter_state AS state",
    )


def normalize_supplied_audience(
    audience: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a supplied audience to the standard schema, preceded by the string columns ``keep``.

    Keeps all rows. Raises ``SchemaMismatch`` unless it has all six columns of ``schemas.MEMBERS``.
    """
    conformed = conform_to_schema(
        audience, {**dict.fromkeys(keep, "string"), **MEMBERS}, "supplied audience"
    )
    return conformed.withColumnsRenamed(
        {"firstname": "first_name", "lastname": "last_name"}
    )


def members(audience: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return distinct normalized rows that have an id, without checking scores or phone ranks."""
    return (
        normalize_supplied_audience(audience, keep)
        .filter(col("external_id").isNotNull())
        .distinct()
    )


def constituency(constituents: DataFrame, name: str) -> DataFrame:
    """Filter the ``constituents`` table to one outreach team."""
    return constituents.filter(col("constituency") == name)


def students(sources: Sources) -> DataFrame:
    """Combine student constituents, school rosters and app users, with ``institution_name``.

    Roster students with an opposed contact are excluded.
    """
    constituents = normalize_supplied_audience(
        constituency(sources.constituents, STUDENT_CONSTITUENCY)
    )
    roster = (
        sources.students.filter("origin = 'roster' AND student_hash IS NOT NULL")
        .withColumn(
            "external_id", ids.external_id(ids.ROSTER_STUDENT_PREFIX, "student_hash")
        )
        .withColumn("phone", coalesce("phone1", "phone2"))
        .select("student_hash", *STUDENT_AUDIENCE_SCHEMA)
        .distinct()
        .join(find_opposed_students(sources.contacts), "student_hash", "left")
        .filter(col("refusals").isNull())
    )
    app_users = sources.students.filter("origin = 'app'").withColumns(
        {
            "external_id": ids.external_id(ids.APP_USER_PREFIX, "user_id"),
            "first_name": title_case(col("first_name")),
            "last_name": title_case(col("last_name")),
            "phone": parse_ten_digits(translate("phone", "-", "")),
        }
    )
    return (
        roster.select(*STUDENT_AUDIENCE_SCHEMA)
        .unionByName(app_users.select(*STUDENT_AUDIENCE_SCHEMA))
        .unionByName(constituents, allowMissingColumns=True)
        .filter(col("external_id").isNotNull())
        .distinct()
    )


def find_opposed_students(contacts: DataFrame) -> DataFrame:
    """Count opposed contacts per ``student_hash`` as ``refusals``."""
    opposed = contacts.filter(is_opposed())
    grouped = opposed.groupBy(ids.student_hash(col("jsonid")).alias("student_hash"))
    return grouped.agg(count("*").alias("refusals"))
