"""Reference SQL for the jobs in ``muster.jobs.pulls``."""

from muster.jobs.sql.allocation import (
    MAIN_PULL,
    STUDENT_MATCHES,
    assigned,
    sample_and_rank,
    first_fit,
    join_within_radius,
    nearest_people,
)
from muster.jobs.sql.common import (
    LISTED_PHONES,
    NOW,
    PHONE_KEY,
    greeting_name,
    build_query,
    title_case,
)
from muster.jobs.sql.lists import EXCLUDED_PHONES
from muster.jobs.sql.people import CONSTITUENCY_AUDIENCE, SUPPORTER_AUDIENCE, supporters
from muster.jobs.sql.shifts import (
    BULK_SHIFTS,
    ELIGIBLE_SHIFTS,
    EXTRACT_EVENT_IDS,
    REQUESTED_SHIFTS,
    SHIFT_LABELS,
    SIGNUP_SHIFTS,
    WEEKLY_SHIFTS,
    catalog,
    build_shift_copy_sql,
)

_COMMON_LIST_COLUMNS = f"""{greeting_name("a.first_name")} AS firstname, {title_case("a.last_name")} AS lastname,
    '+1' || a.phone AS cell, a.zip, a.external_id, state1, day1, time1, s.address1"""
_MEMBERS = f"{CONSTITUENCY_AUDIENCE} AND constituency = 'union_members'"
_NEXT_TEN_DAYS = f"starts_at BETWEEN {NOW} AND {NOW} + INTERVAL 10 DAY"


def _build_requested_list_sql(assignments_sql: str) -> str:
    return f"""
SELECT {_COMMON_LIST_COLUMNS}, s.venue AS venue1, city1, r.ak_title AS event_title1, r.combo AS combo_meal1,
    event_category1, r.event1_link AS link1, r.job_id::VARCHAR AS job_id,
    a.event_id::VARCHAR AS ak_event_id, a.mobilize_id, r.mobilize_timeslot_id,
    r.van_event_van_id, r.van_timeslot_id
FROM ({assignments_sql}) a
JOIN ({SHIFT_LABELS}) USING (event_id)
JOIN shifts s ON s.id = a.event_id
JOIN job_requests r ON r.request_id = a.request_id
WHERE state1 IS NOT NULL
"""


def _build_generated_list_sql(
    assignments_sql: str, shifts_sql: str = ELIGIBLE_SHIFTS
) -> str:
    return f"""
SELECT {_COMMON_LIST_COLUMNS}, city1, venue1, event_title1, combo_meal1, event_category1, link1,
    a.event_id::VARCHAR AS ak_event_id, a.mobilize_id::VARCHAR AS mobilize_id,
    mobilize_timeslot_id::VARCHAR AS mobilize_timeslot_id,
    van_event_van_id::VARCHAR AS van_event_van_id, van_timeslot_id::VARCHAR AS van_timeslot_id
FROM ({assignments_sql}) a
JOIN ({SHIFT_LABELS}) USING (event_id)
JOIN ({build_shift_copy_sql(shifts_sql)}) USING (event_id, mobilize_id)
JOIN shifts s ON s.id = a.event_id
WHERE state1 IS NOT NULL
"""


def _build_adhoc_shifts_sql(
    shifts_sql: str, condition: str, radius: int = 20, capacity: str = "capacity"
) -> str:
    return f"""
SELECT * REPLACE ({capacity} AS capacity), {radius} AS radius, 0 AS request_id
FROM ({shifts_sql}) WHERE {condition}
"""


PULL_REQUESTED = _build_requested_list_sql(assigned(SUPPORTER_AUDIENCE, SIGNUP_SHIFTS))
PULL_BULK = _build_requested_list_sql(assigned(SUPPORTER_AUDIENCE, BULK_SHIFTS))
PULL_MERGED = _build_requested_list_sql(assigned(SUPPORTER_AUDIENCE, REQUESTED_SHIFTS))
PULL_CONSTITUENCY = _build_requested_list_sql(assigned(_MEMBERS, SIGNUP_SHIFTS))
PULL_BULK_CONSTITUENCY = _build_requested_list_sql(assigned(_MEMBERS, BULK_SHIFTS))
PULL_MERGED_CONSTITUENCY = _build_requested_list_sql(
    assigned(_MEMBERS, REQUESTED_SHIFTS)
)
PULL_STUDENTS = _build_generated_list_sql(first_fit(sample_and_rank(STUDENT_MATCHES)))

PULL_ADHOC = _build_generated_list_sql(
    assigned(
        SUPPORTER_AUDIENCE, _build_adhoc_shifts_sql(ELIGIBLE_SHIFTS, _NEXT_TEN_DAYS)
    )
)

_NON_EXCLUDED_SUPPORTERS = (
    f"FROM ({SUPPORTER_AUDIENCE}) ANTI JOIN ({EXCLUDED_PHONES}) USING (phone)"
)
PULL_WITH_AUTO_EXCLUSIONS = _build_requested_list_sql(
    assigned(_NON_EXCLUDED_SUPPORTERS, WEEKLY_SHIFTS)
)

REVIEW_BEFORE_PUBLISH = build_query(
    f"""
SELECT event_id, s.mobilize_id, request_id, s.job_id, starts_at, event_state, radius, s.capacity,
    attendee_count, r.ak_title AS event_title, r.combo, coalesce(near, 0) AS candidates,
    coalesce(chosen, 0) AS assigned, if(state1 IS NULL, 0, coalesce(chosen, 0)) AS listed
FROM ({WEEKLY_SHIFTS}) s
LEFT JOIN in_reach USING (event_id, mobilize_id, request_id)
LEFT JOIN placed USING (event_id, mobilize_id, request_id)
JOIN (SELECT event_id, state1 FROM ({SHIFT_LABELS})) USING (event_id)
JOIN job_requests r USING (request_id)
""",
    matched=sample_and_rank(
        join_within_radius(_NON_EXCLUDED_SUPPORTERS, WEEKLY_SHIFTS)
    ),
    in_reach="SELECT event_id, mobilize_id, request_id, count(*) AS near FROM matched GROUP BY ALL",
    placed=f"""
SELECT event_id, mobilize_id, request_id, count(*) AS chosen
FROM ({first_fit("FROM matched")}) GROUP BY ALL
""",
)

PULL_FROM_PASTED_LINKS = _build_generated_list_sql(
    assigned(
        f"""FROM ({SUPPORTER_AUDIENCE})
        ANTI JOIN ({LISTED_PHONES} AND contains(table_name, 'EXCLUSION')) USING (phone)""",
        _build_adhoc_shifts_sql(
            ELIGIBLE_SHIFTS,
            f"mobilize_id IN (SELECT mobilize_id FROM ({EXTRACT_EVENT_IDS}))",
            capacity="25",
        ),
    )
)

PULL_PINNED = build_query(
    _build_requested_list_sql("FROM placed"),
    **MAIN_PULL,
    pinned=f"""
SELECT * FROM ({nearest_people("FROM candidates")})
WHERE event_id = (SELECT event_id FROM candidates GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
QUALIFY user_rank_for_event = min(user_rank_for_event) OVER (PARTITION BY external_id)
""",
    placed="FROM pinned UNION ALL BY NAME FROM assignment ANTI JOIN pinned USING (external_id)",
)

PULL_PINNED_NEAREST_ONLY = build_query(
    _build_requested_list_sql("FROM placed"),
    **MAIN_PULL,
    held=f"""
SELECT external_id, event_id FROM ({nearest_people("FROM candidates")})
WHERE event_id = (SELECT event_id FROM candidates GROUP BY 1 HAVING min(proximity_rank) = 1
    ORDER BY count(*) DESC, 1 LIMIT 1)
""",
    placed="""
FROM candidates SEMI JOIN held USING (external_id, event_id) WHERE proximity_rank = 1
UNION ALL BY NAME FROM assignment ANTI JOIN held USING (external_id)
""",
)

PULL_BY_JOB = build_query(
    """
SELECT usual.* REPLACE ('We''ll text you the address.' AS combo_meal1,
    CASE WHEN event_category1 ILIKE '%debate%' THEN 'Debate Watch Party'
         ELSE coalesce(c.ak_title, event_title1) END AS event_title1)
FROM usual LEFT JOIN job_requests c
    ON c.kind = 'copy' AND c.job_id = usual.job_id::BIGINT AND c.mobilize_id = usual.mobilize_id
QUALIFY 1 = row_number() OVER (PARTITION BY external_id ORDER BY c.request_id)
""",
    usual=_build_requested_list_sql(
        assigned(
            supporters("1"),
            f"""{SIGNUP_SHIFTS} AND job_id IN (455, 463, 464)
            AND request_id IN (SELECT request_id FROM job_requests WHERE latest >= '2020-02-25')""",
        )
    ),
)

PULL_WITH_OVERRIDES = build_query(
    """
SELECT usual.* REPLACE ('the Field Office' AS venue1, 'Barnstorm' AS event_title1,
    '/event/' || c.code || '/' || s.id AS link1)
FROM usual JOIN shifts s ON s.id = ak_event_id::BIGINT JOIN lookups c ON c.id = s.campaign_id
""",
    usual=_build_generated_list_sql(
        assigned(
            SUPPORTER_AUDIENCE,
            _build_adhoc_shifts_sql(catalog("true"), _NEXT_TEN_DAYS, 15, "30"),
        ),
        catalog("true"),
    ),
)

_EARLY_VOTING_COLUMNS = (
    "'/go/vote-early' AS link1, 'Tuesday, Mar 3' AS day1, '7:00 AM' AS time1"
)

PULL_STATEWIDE = f"""
SELECT DISTINCT external_id, {greeting_name("first_name", 25)} AS firstname, last_name AS lastname,
    '+1' || phone AS cell, zip, state, {_EARLY_VOTING_COLUMNS}
FROM ({SUPPORTER_AUDIENCE}) WHERE state IN ('BR', 'CL')
"""

PULL_STATE_CONSTITUENCY = f"""
SELECT external_id, {greeting_name("m.firstname", 25)} AS firstname, lastname, '+1' || phone AS cell,
    zip, state AS state1, {_EARLY_VOTING_COLUMNS}
FROM constituents m WHERE constituency = 'union_members' AND state IN ('BR', 'CL')
"""


def _build_tier_ctes(tier: int) -> dict[str, str]:
    """Build the CTEs for one tier's list, excluding phones already listed in earlier tiers."""
    exclusion_filter = "".join(
        f" AND '+1' || phone NOT IN (SELECT cell FROM list{prior_tier})"
        for prior_tier in range(1, tier)
    )
    return {
        f"selected{tier}": f"""{SIGNUP_SHIFTS} AND request_id IN (
            SELECT request_id FROM job_requests
            WHERE if(priority IN (1, 2), priority, 3) = {tier})""",
        f"matches{tier}": join_within_radius(
            f"FROM audience WHERE true {exclusion_filter}", f"FROM selected{tier}"
        ),
        f"list{tier}": _build_requested_list_sql(
            first_fit(sample_and_rank(f"FROM matches{tier}"))
        ),
    }


_CASCADE_CTES = {
    "audience": SUPPORTER_AUDIENCE,
    **_build_tier_ctes(1),
    **_build_tier_ctes(2),
    **_build_tier_ctes(3),
}

PULL_CASCADE = build_query(
    " UNION ALL ".join(
        f"SELECT {tier} AS tier, * FROM list{tier}" for tier in (1, 2, 3)
    ),
    **_CASCADE_CTES,
)

PULL_CASCADE_RESTART = build_query(
    "UNION ALL".join(f"""
SELECT 't20200224_tier{tier}' AS table_name, job_id, event_state AS state, {NOW} AS created_at,
    max(starts_at)::DATE AS event_date, (SELECT count(*) FROM list{tier}) AS list_rows
FROM selected{tier} WHERE EXISTS (FROM matches{tier}) GROUP BY job_id, event_state
""" for tier in (1, 2, 3)),
    **_CASCADE_CTES,
)


def _build_day_ctes(day: int) -> dict[str, str]:
    """Build the CTEs that create one day's list and add it to the next day's texts and ledger."""
    pull_time = f"({NOW} + INTERVAL {day} DAY)"
    history_filter = (
        f"table_name NOT IN (SELECT table_name FROM days WHERE day >= {day})"
    )
    return {
        f"selected{day}": f"{SIGNUP_SHIFTS} AND starts_at::DATE = {pull_time}::DATE + 2",
        f"taken{day}": f"""
SELECT phone FROM texts{day} WHERE contains(table_name, 'EXCLUSION') OR table_name IN (
    SELECT table_name FROM ledger{day} WHERE {history_filter} AND event_date > {pull_time}::DATE
        AND (state = 'NATL' OR state IN (SELECT event_state FROM selected{day})))
UNION
SELECT phone FROM (
    SELECT phone, min(texted_at) AS asked_at FROM texts{day} WHERE {history_filter} GROUP BY 1, table_name)
WHERE asked_at > {pull_time} - INTERVAL 168 HOUR AND asked_at <= {pull_time}
GROUP BY phone HAVING count(*) >= 2""",
        f"matches{day}": join_within_radius(
            f"FROM audience ANTI JOIN taken{day} USING (phone)", f"FROM selected{day}"
        ),
        f"list{day}": f"""
SELECT table_name, pulled.*
FROM days, ({_build_requested_list_sql(first_fit(sample_and_rank(f"FROM matches{day}")))}) pulled
WHERE day = {day}""",
        f"texts{day + 1}": f"""
FROM texts{day} UNION ALL SELECT table_name, {PHONE_KEY}, {pull_time} FROM list{day}""",
        f"ledger{day + 1}": f"""
FROM ledger{day} UNION ALL SELECT table_name, event_state, starts_at::DATE FROM days, selected{day}
WHERE day = {day} AND EXISTS (FROM matches{day})""",
    }


PULL_DAILY_SCHEDULE = build_query(
    " UNION ALL ".join(f"FROM list{day}" for day in range(7)),
    audience=SUPPORTER_AUDIENCE,
    days=f"""SELECT range AS day, strftime({NOW} + to_days(range), 't%Y%m%d_daily') AS table_name
        FROM range(7)""",
    texts0=f"SELECT table_name, {PHONE_KEY} AS phone, texted_at FROM past_lists",
    ledger0="SELECT table_name, state, event_date FROM ledger",
    **{name: sql for day in range(7) for name, sql in _build_day_ctes(day).items()},
)

LEDGER_UPSERT = f"""
SELECT * FROM ledger WHERE table_name <> 't20200224_field_week'
UNION ALL
SELECT job_id, 't20200224_field_week', event_state, {NOW}, max(starts_at)::DATE
FROM ({WEEKLY_SHIFTS}) GROUP BY job_id, event_state
"""

LEDGER_CONCURRENT_WRITERS = build_query(
    "FROM ledger ANTI JOIN recorded USING (table_name) UNION ALL FROM recorded",
    recorded=f"""
SELECT job_id, 't20200224_job_' || job_id AS table_name, event_state, {NOW}, max(starts_at)::DATE
FROM ({SIGNUP_SHIFTS}) GROUP BY job_id, event_state
""",
)
