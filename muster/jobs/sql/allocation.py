"""Reference SQL for the jobs in ``muster.jobs.allocation``."""

from muster.jobs.sql.common import ASKS, NOW, build_query
from muster.jobs.sql.people import (
    STUDENT_AUDIENCE,
    SUPPORTER_AUDIENCE,
    connected_components,
)
from muster.jobs.sql.shifts import ELIGIBLE_SHIFTS, SHIFT_LABELS, SIGNUP_SHIFTS


def join_within_radius(
    people_sql: str, shifts_sql: str, condition: str = "true"
) -> str:
    """Build a query that joins each shift to the people within its radius."""
    return f"""
SELECT p.external_id, p.first_name, p.last_name, p.phone, p.zip, p.state, z.distance,
    s.event_id, s.mobilize_id, s.request_id, s.capacity, s.attendee_count
FROM ({people_sql}) p
JOIN zip_pairs z ON z.zip_2 = p.zip
JOIN ({shifts_sql}) s ON s.event_zip = z.zip_1
WHERE z.distance <= s.radius AND {condition}
"""


def sample_and_rank(matches_sql: str) -> str:
    """Build a query that samples one match per person and event and adds its proximity rank."""
    return f"""
SELECT *, (row_number() OVER (PARTITION BY external_id
    ORDER BY distance NULLS LAST, event_id, mobilize_id))::INT AS proximity_rank
FROM (
    SELECT * FROM ({matches_sql})
    QUALIFY 1 = row_number() OVER (PARTITION BY external_id, mobilize_id
        ORDER BY md5('42|' || external_id || '|' || event_id),
            distance, request_id, phone, zip, first_name, last_name, state))
"""


def first_fit(candidates_sql: str, acceptance_rate: str = "0.01") -> str:
    """Build a query that assigns each person to the nearest shift where they rank within quota.

    Only each person's five nearest candidates are considered.
    """
    return f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, proximity_rank
        ORDER BY distance NULLS LAST, external_id) AS queue_position
    FROM ({candidates_sql}))
WHERE proximity_rank <= 5 AND queue_position * {acceptance_rate} <= capacity::BIGINT - attendee_count
QUALIFY proximity_rank = min(proximity_rank) OVER (PARTITION BY external_id)
"""


def assigned(people_sql: str, shifts_sql: str, condition: str = "true") -> str:
    """Build the full allocation query: radius join, sampling, ranking and first-fit assignment."""
    return first_fit(
        sample_and_rank(join_within_radius(people_sql, shifts_sql, condition))
    )


MATCHES = join_within_radius(SUPPORTER_AUDIENCE, SIGNUP_SHIFTS)
CANDIDATES = sample_and_rank(MATCHES)
MAIN_PULL = {"candidates": CANDIDATES, "assignment": first_fit("FROM candidates")}
QUOTAS = f"""
SELECT event_id, event_zip,
    greatest(coalesce((max(capacity)::BIGINT - attendee_count) * 100, 0), 0) AS quota
FROM ({SIGNUP_SHIFTS}) GROUP BY event_id, event_zip, attendee_count
"""
_ASSIGNMENT_COLUMNS = (
    "external_id, event_id, mobilize_id, request_id, phone, distance, proximity_rank, "
    "queue_position"
)

RADIUS_CANDIDATES = f"""
SELECT external_id, mobilize_id, event_id, request_id, phone, zip, distance, capacity,
    attendee_count, proximity_rank
FROM ({CANDIDATES})
"""

STUDENT_MATCHES = build_query(
    """
SELECT p.*, z.distance, s.event_id, s.mobilize_id, 0 AS request_id, s.capacity, s.attendee_count
FROM pupils p JOIN zip_pairs z ON z.zip_2 = p.zip JOIN campus s ON s.event_zip = z.zip_1
WHERE z.distance <= 20
UNION
SELECT p.*, z.distance, s.event_id, s.mobilize_id, 0, s.capacity, s.attendee_count
FROM pupils p JOIN campus s ON s.school_name = p.institution_name
LEFT JOIN zip_pairs z ON z.zip_1 = s.event_zip AND z.zip_2 = p.zip
""",
    pupils=STUDENT_AUDIENCE,
    campus=f"""
SELECT e.*, r.school_name
FROM ({ELIGIBLE_SHIFTS}) e JOIN job_requests r USING (mobilize_id) WHERE r.kind = 'school'
""",
)

STUDENT_CANDIDATES = f"""
SELECT external_id, mobilize_id, event_id, phone, zip, distance, proximity_rank
FROM ({sample_and_rank(STUDENT_MATCHES)})
"""


def nearest_people(candidates_sql: str) -> str:
    """Build a query that selects the 999 nearest candidates per shift."""
    return f"""
SELECT *, (row_number() OVER (PARTITION BY event_id
    ORDER BY distance, external_id, mobilize_id))::INT AS user_rank_for_event
FROM ({candidates_sql}) QUALIFY user_rank_for_event <= 999
"""


NEAREST_PEOPLE_PER_SHIFT = f"""
SELECT event_id, user_rank_for_event, external_id, mobilize_id, distance, proximity_rank
FROM ({nearest_people(CANDIDATES)})
"""

FIRST_FIT_ASSIGNMENT = f"SELECT {_ASSIGNMENT_COLUMNS} FROM ({first_fit(CANDIDATES)})"

SAME_STATE_ASSIGNMENT = f"""
SELECT {_ASSIGNMENT_COLUMNS}, state
FROM ({assigned(SUPPORTER_AUDIENCE, SIGNUP_SHIFTS, "p.state = s.event_state")})
"""

FREQUENCY_CAPPED_ASSIGNMENT = build_query(
    f"""
SELECT {_ASSIGNMENT_COLUMNS}, coalesce(asks, 0) AS recent_asks
FROM ({assigned("FROM free", SIGNUP_SHIFTS)}) LEFT JOIN recent USING (phone)
""",
    recent=f"""
SELECT phone, count(*) AS asks FROM ({ASKS})
WHERE asked_at > {NOW} - INTERVAL 7 DAY AND asked_at <= {NOW} GROUP BY phone
""",
    free=f"""
SELECT * FROM ({SUPPORTER_AUDIENCE})
WHERE phone NOT IN (SELECT phone FROM recent WHERE asks >= 2)
QUALIFY external_id = min(external_id) OVER (PARTITION BY phone)
""",
)

REPULL_CHANGES = f"""
SELECT external_id,
    CASE WHEN o.event_id IS NULL THEN 'added' WHEN n.event_id IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    o.event_id AS old_event_id, o.phone AS old_phone,
    n.event_id AS new_event_id, n.phone AS new_phone
FROM ({FIRST_FIT_ASSIGNMENT}) o
FULL JOIN ({assigned(SUPPORTER_AUDIENCE, f"{SIGNUP_SHIFTS} AND starts_at > {NOW}")}) n
    USING (external_id)
WHERE o.event_id IS DISTINCT FROM n.event_id OR o.phone IS DISTINCT FROM n.phone
"""

COVERAGE_REPORT = build_query(
    """
SELECT c.event_id, r.ak_title AS event_title, s.starts_at::DATE AS event_date, c.capacity,
    c.capacity::BIGINT - c.attendee_count AS rsvps_needed,
    (rsvps_needed * 100)::DOUBLE AS texts_needed,
    count(*) FILTER (c.proximity_rank = 1) AS closest_event, count(*) AS all_users,
    count(a.event_id) AS assigned_users,
    if(closest_event >= texts_needed, 1, 0) AS sufficient_phones_closest,
    if(all_users >= texts_needed, 1, 0) AS sufficient_phones_all
FROM candidates c
LEFT JOIN assignment a USING (external_id, mobilize_id)
JOIN job_requests r ON r.request_id = c.request_id
JOIN shifts s ON s.id = c.event_id
GROUP BY c.event_id, r.ak_title, s.starts_at, c.capacity, c.attendee_count
""",
    **MAIN_PULL,
)

SHIFT_FILL_REPORT = build_query(
    f"""
SELECT event_id, quota, count(external_id) AS assigned,
    count(*) FILTER (proximity_rank = 1) AS assigned_nearest, assigned - quota AS surplus,
    CASE WHEN quota = 0 THEN 'full'
         WHEN event_id NOT IN (SELECT event_id FROM candidates) THEN 'unreached'
         WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'over' ELSE 'met' END AS fill
FROM ({QUOTAS}) LEFT JOIN assignment USING (event_id) GROUP BY event_id, quota
""",
    **MAIN_PULL,
)

STAGE_COUNTS = build_query(
    f"""
SELECT *, stage IN ('shifts', 'matches') AND row_count = 0 AS stops_pull FROM (
    SELECT 'shifts' AS stage, count(*) AS row_count FROM ({SIGNUP_SHIFTS})
    UNION ALL SELECT 'audience', count(*) FROM ({SUPPORTER_AUDIENCE})
    UNION ALL SELECT 'matches', count(*) FROM ({MATCHES})
    UNION ALL SELECT 'candidates', count(*) FROM candidates
    UNION ALL SELECT 'assigned', count(*) FROM assignment
    UNION ALL SELECT 'listed', count(state1) FROM assignment JOIN ({SHIFT_LABELS}) USING (event_id))
""",
    **MAIN_PULL,
)

AUDIENCE_OUTCOMES = build_query(
    f"""
SELECT external_id,
    CASE WHEN a.event_id IS NOT NULL THEN 'assigned'
         WHEN count(c.event_id) = 0 THEN 'out_of_range'
         WHEN bool_or(c.capacity > c.attendee_count AND c.proximity_rank <= 5) THEN 'crowded_out'
         WHEN bool_or(c.capacity > c.attendee_count) THEN 'open_beyond_five'
         ELSE 'all_full' END AS outcome,
    count(c.event_id) AS options, min(c.distance) AS nearest_distance, a.event_id
FROM (SELECT DISTINCT external_id FROM ({SUPPORTER_AUDIENCE}))
LEFT JOIN candidates c USING (external_id)
LEFT JOIN assignment a USING (external_id)
GROUP BY external_id, a.event_id
""",
    **MAIN_PULL,
)

ACCEPTANCE_RATE_SWEEP = build_query(
    "UNION ALL".join(f"""
SELECT {rate}::DECIMAL(9, 6) AS rate, nth::INT AS proximity_rank, count(event_id) AS people,
    count(DISTINCT event_id) AS shifts, avg(distance) AS mean_distance
FROM range(1, 6) ranks(nth)
LEFT JOIN ({first_fit("FROM candidates", rate)}) a ON a.proximity_rank = nth
GROUP BY nth
""" for rate in ("0.005", "0.01", "0.02", "0.07", "0.5")),
    candidates=CANDIDATES,
)

TURNOUT_ROLLUP = build_query(
    """
SELECT (3 - grouping(event_state) - grouping(category_name) - grouping(event_date))::INT AS depth,
    event_state, category_name, event_date, count(*) AS people, count(DISTINCT phone) AS phones,
    count(DISTINCT event_id) AS shifts, count(*) / 100 AS expected_rsvps,
    avg(distance) AS mean_distance
FROM placed GROUP BY ROLLUP (event_state, category_name, event_date) HAVING count(*) > 0
""",
    placed=f"""
SELECT *, starts_at::DATE AS event_date
FROM ({FIRST_FIT_ASSIGNMENT}) JOIN ({ELIGIBLE_SHIFTS}) USING (event_id, mobilize_id)
""",
)

COMPETING_EVENTS = build_query(
    """
SELECT a.mobilize_id AS mobilize_id_a, b.mobilize_id AS mobilize_id_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS overlap,
    count(*) FILTER (a.won) AS won_by_a, count(*) FILTER (b.won) AS won_by_b
FROM pools a JOIN pools b ON a.external_id = b.external_id AND a.mobilize_id < b.mobilize_id
GROUP BY a.mobilize_id, b.mobilize_id, a.size, b.size
""",
    **MAIN_PULL,
    pools="""
SELECT external_id, mobilize_id, a.event_id IS NOT NULL AS won,
    count(*) OVER (PARTITION BY mobilize_id) AS size
FROM candidates c LEFT JOIN assignment a USING (external_id, mobilize_id)
WHERE c.proximity_rank <= 5
""",
)

_EVENT_EDGES = """
SELECT mobilize_id AS node, 'person ' || external_id AS tie FROM candidates
UNION SELECT mobilize_id, 'shift ' || event_id FROM candidates
"""

INDEPENDENT_EVENT_GROUPS = build_query(
    """
SELECT node AS mobilize_id, lowest AS group_id, group_events, group_people
FROM grouped JOIN sizes USING (lowest)
""",
    candidates=CANDIDATES,
    grouped=connected_components(_EVENT_EDGES),
    sizes="""
SELECT lowest, count(DISTINCT node) AS group_events, count(DISTINCT external_id) AS group_people
FROM grouped JOIN candidates ON mobilize_id = node GROUP BY lowest
""",
)
