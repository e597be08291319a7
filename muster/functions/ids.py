"""Build namespaced person ids and extract ids from JSON or pasted links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    size,
    transform,
    when,
)

# Prefixes that prevent person id collisions across source systems.
ACCOUNT_PREFIX = "ak_"
VOTER_PREFIX = "dnc_"
ROSTER_STUDENT_PREFIX = "student_"
APP_USER_PREFIX = "app_"
PLEDGE_CARD_PREFIX = "card_"

# Matches an event id in a link. Longer digit runs could overflow a bigint and are ignored.
EVENT_LINK_PATTERN = r"/(?:event|mobilize)/([0-9]{1,18})(?![0-9])"


def external_id(prefix: str, id_column: str) -> Column:
    """Prepend the source prefix to the id in ``id_column``; null if the id is null."""
    return concat(lit(prefix), col(id_column).cast("string"))


def contact_owner_id() -> Column:
    """Return a contact row's person id: the account id, falling back to the voter id."""
    return coalesce(
        external_id(ACCOUNT_PREFIX, "actionkit_id"),
        external_id(VOTER_PREFIX, "person_id"),
    )


def account_and_voter_ids() -> Column:
    """Return a contact or phone row's account and voter ids as an array; either can be null."""
    return array(
        external_id(ACCOUNT_PREFIX, "actionkit_id"),
        external_id(VOTER_PREFIX, "person_id"),
    )


def student_hash(document: Column) -> Column:
    """Extract the non-empty top-level string ``student_hash`` from valid JSON; otherwise null."""
    # The parser ignores anything after the first JSON value. Wrapping the document as the first
    # of two array elements makes trailing content detectable.
    parsed_array = from_json(
        concat(lit("["), document, lit(", {}]")),
        "array<struct<student_hash: variant>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def extract_hash(parsed: Column) -> Column:
        value = get(parsed, 0)["student_hash"]
        is_string = (size(parsed) == 2) & (schema_of_variant(value) == "STRING")
        return when(is_string & (value.cast("string") != ""), value.cast("string"))

    # The prefilter skips parsing for most rows; the array transform parses the rest only once.
    may_contain_hash = document.contains("student_hash") | document.contains("\\u")
    return when(may_contain_hash, transform(array(parsed_array), extract_hash)[0])


def extract_linked_event_ids(text: Column, pattern: str = EVENT_LINK_PATTERN) -> Column:
    """Extract all sign-up event ids from links in free text, including duplicates."""
    return regexp_extract_all(text, lit(pattern), 1).cast("array<bigint>")
