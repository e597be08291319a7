"""Reference SQL for the jobs in ``muster.jobs.people``."""

from muster.jobs.sql.common import (
    STUDENT_HASH,
    greeting_name,
    build_query,
    parse_ten_digits,
    title_case,
)
from muster.jobs.sql.lists import EXCLUDED_PHONES


def supporters(voter_scores: str) -> str:
    """Build the supporter audience query.

    Includes account holders who are uncontacted or have a supportive or unscored contact,
    and voters whose support score is in the comma-separated ``voter_scores``.
    """
    return f"""
SELECT 'ak_' || id AS external_id, first_name, last_name, phone, zip, state
FROM accounts JOIN phones p ON p.actionkit_id = id AND cell_rank_for_person = 1
WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.actionkit_id = id)
    OR id IN (SELECT actionkit_id FROM contacts WHERE coalesce(support_int, 1) IN (1, 2))
QUALIFY 1 = row_number() OVER (PARTITION BY phone ORDER BY created_at DESC NULLS LAST, id DESC)
UNION
SELECT 'dnc_' || person_id, contact_first_name, contact_last_name, phone, voter_zip, voter_state
FROM contacts c JOIN phones USING (person_id)
WHERE cell_rank_for_person = 1 AND c.actionkit_id IS NULL AND unique_id_flag
    AND support_int IN ({voter_scores})
"""


SUPPORTER_AUDIENCE = supporters("1, 2")

CONSTITUENCY_AUDIENCE = """
SELECT DISTINCT constituency, external_id, firstname AS first_name, lastname AS last_name,
    phone, zip, state
FROM constituents WHERE external_id IS NOT NULL
"""

STUDENT_AUDIENCE = build_query(
    "SELECT * FROM everyone WHERE external_id IS NOT NULL",
    opposed=f"SELECT {STUDENT_HASH} AS student_hash FROM contacts WHERE support_int IN (4, 5)",
    everyone=f"""
SELECT external_id, firstname AS first_name, lastname AS last_name, phone, zip, state,
    NULL AS institution_name
FROM constituents WHERE constituency = 'student'
UNION
SELECT 'student_' || student_hash, first_name, last_name, coalesce(phone1, phone2), zip, state,
    institution_name
FROM students ANTI JOIN opposed USING (student_hash) WHERE origin = 'roster'
UNION
SELECT 'app_' || user_id, {title_case("first_name")}, {title_case("last_name")},
    {parse_ten_digits("replace(phone, '-', '')")}, zip, state, institution_name
FROM students WHERE origin = 'app'
""",
)

RECIPIENT_FIELDS = f"""
SELECT external_id, {greeting_name("first_name")} AS firstname, {title_case("last_name")} AS lastname,
    '+1' || phone AS cell, zip
FROM ({SUPPORTER_AUDIENCE})
"""

BLOCKED_NAME_HITS = build_query(
    """
SELECT code AS name_pattern, count(external_id) AS matched_rows,
    count(DISTINCT external_id) AS people, count(DISTINCT first_name) AS spellings,
    count(*) FILTER (matching = 1) AS sole_rows
FROM patterns LEFT JOIN hits USING (code) GROUP BY code
""",
    patterns="SELECT code FROM lookups WHERE kind = 'blocked_name'",
    audience=f"SELECT *, row_number() OVER () AS row_id FROM ({SUPPORTER_AUDIENCE})",
    hits="""
SELECT *, count(*) OVER (PARTITION BY row_id) AS matching
FROM audience JOIN patterns ON lower(first_name) LIKE lower(code)
""",
)

SHARED_PHONES = f"""
SELECT phone,
    count(DISTINCT external_id) FILTER (starts_with(external_id, 'ak_')) AS account_ids,
    count(DISTINCT external_id) FILTER (starts_with(external_id, 'dnc_')) AS voter_ids,
    count(DISTINCT zip) AS zips, min(external_id) AS first_id
FROM ({SUPPORTER_AUDIENCE}) GROUP BY phone HAVING count(DISTINCT external_id) > 1
"""

OPPOSED_SUPPORTERS = build_query(
    f"""
SELECT * FROM latest
WHERE support_int >= 4 AND external_id IN (SELECT external_id FROM ({SUPPORTER_AUDIENCE}))
""",
    answers="""
SELECT DISTINCT unnest(['ak_' || actionkit_id, 'dnc_' || person_id]) AS external_id,
    contact_id, support_int, contacted_at
FROM contacts WHERE support_int BETWEEN 1 AND 5
""",
    latest="""
SELECT external_id, support_int, contacted_at,
    count(*) FILTER (support_int <= 2) OVER (PARTITION BY external_id) AS supportive,
    count(*) FILTER (support_int >= 4) OVER (PARTITION BY external_id) AS opposed
FROM answers
QUALIFY 1 = row_number() OVER (PARTITION BY external_id
    ORDER BY contacted_at DESC NULLS LAST, contact_id DESC)
""",
)

REMAINING_AUDIENCE = f"""
SELECT state, count(DISTINCT external_id) AS people,
    count(DISTINCT external_id) FILTER (lists IS NULL) AS free_people,
    count(DISTINCT phone) FILTER (lists IS NULL) AS free_phones,
    free_people / people AS free_share
FROM ({SUPPORTER_AUDIENCE}) LEFT JOIN ({EXCLUDED_PHONES}) USING (phone) GROUP BY state
"""

REPAIRABLE_ZIPS = build_query(
    """
SELECT zip, repeat('0', greatest(5 - length(digits), 0)) || digits AS repaired_zip,
    count(DISTINCT external_id) AS supporters
FROM typed
WHERE digits <> '' AND zip NOT IN (SELECT zip_2 FROM zip_pairs)
    AND repaired_zip IN (SELECT zip_2 FROM zip_pairs)
GROUP BY ALL
""",
    typed=rf"""
SELECT *, regexp_extract(zip, '^\s*(\d+)(-\d*)?\s*$', 1) AS digits FROM ({SUPPORTER_AUDIENCE})
""",
)

SCHOOL_MAPPING_CHECK = build_query(
    r"""
SELECT school_name, events, count(*) FILTER (institution_name = school_name) AS students,
    count(*) FILTER (institution_name <> school_name) AS near_misses
FROM mapped LEFT JOIN enrolled ON lower(trim(regexp_replace(institution_name, '\s+', ' ', 'g')))
    = lower(trim(regexp_replace(school_name, '\s+', ' ', 'g')))
GROUP BY school_name, events
""",
    mapped="""
SELECT school_name, count(DISTINCT mobilize_id) AS events
FROM job_requests WHERE kind = 'school' AND mobilize_id IS NOT NULL GROUP BY school_name
""",
    enrolled=f"SELECT DISTINCT external_id, institution_name FROM ({STUDENT_AUDIENCE})",
)


def connected_components(memberships_sql: str) -> str:
    """Build a query that labels each ``node`` with the ``lowest`` node in its connected component.

    Two nodes are adjacent if they share a ``tie`` value in ``memberships_sql``.
    """
    return f"""
WITH RECURSIVE members AS MATERIALIZED ({memberships_sql}),
links AS MATERIALIZED (
    SELECT DISTINCT a.node AS here, b.node AS there FROM members a JOIN members b USING (tie)),
reachable(node, other) AS (
    SELECT node, node FROM members
    UNION
    SELECT node, there FROM reachable JOIN links ON here = other)
SELECT node, min(other) AS lowest FROM reachable GROUP BY node
"""


_PHONE_OWNERS = """
SELECT DISTINCT * FROM (
    SELECT unnest(['ak_' || actionkit_id, 'dnc_' || person_id]) AS node,
        CASE WHEN phone BETWEEN 1000000000 AND 9999999998 THEN phone END AS tie
    FROM phones)
WHERE node IS NOT NULL
"""

IDENTITY_CLUSTERS = f"""
SELECT node AS external_id, lowest AS cluster_id,
    count(*) OVER (PARTITION BY lowest) AS cluster_size
FROM ({connected_components(_PHONE_OWNERS)})
"""

_INVALID_ZIP = "NOT EXISTS (SELECT 1 FROM zip_pairs WHERE zip_2 = t.{})"
_INVALID_STATE = (
    "NOT EXISTS (SELECT 1 FROM lookups WHERE kind = 'state' AND code = t.{})"
)
_INVALID_PHONE = "coalesce(phone, 0) NOT BETWEEN 1000000000 AND 9999999999"
_UNKNOWN_ACCOUNT = (
    "actionkit_id IS NOT NULL AND actionkit_id NOT IN (SELECT id FROM accounts)"
)
_SOURCES_WITH_LOCATION = ("accounts", "constituents", "students", "shifts")
_VALIDATION_RULES = [
    *(
        (source, "bad_zip", _INVALID_ZIP.format("zip"))
        for source in _SOURCES_WITH_LOCATION
    ),
    *(
        (source, "bad_state", _INVALID_STATE.format("state"))
        for source in _SOURCES_WITH_LOCATION
    ),
    ("contacts", "bad_zip", _INVALID_ZIP.format("voter_zip")),
    ("contacts", "bad_state", _INVALID_STATE.format("voter_state")),
    ("contacts", "bad_score", "support_int NOT BETWEEN 1 AND 5"),
    ("contacts", "no_account", _UNKNOWN_ACCOUNT),
    ("phones", "no_account", _UNKNOWN_ACCOUNT),
    ("phones", "bad_phone", _INVALID_PHONE),
    ("constituents", "bad_phone", _INVALID_PHONE),
]

VALIDATE_SOURCES = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, '{rule}' AS rule, count(*) AS total_rows,
    count(*) FILTER (fails) AS failed_rows FROM (SELECT {predicate} AS fails FROM {source} t)"""
    for source, rule, predicate in _VALIDATION_RULES
)
