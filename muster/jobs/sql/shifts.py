"""SQL queries for the expected output of the jobs in ``muster.jobs.shifts``."""

from muster.jobs.sql.common import NOW, build_query, title_case


def catalog(condition: str) -> str:
    """Build a query for linked daytime shifts with a ZIP and category that match ``condition``."""
    return f"""
SELECT DISTINCT s.id AS event_id, l.mobilize_id, c.code AS category_name, s.zip AS event_zip,
    s.state AS event_state, s.starts_at, s.attendee_count,
    CASE WHEN c.code = 'community-canvass' THEN least(coalesce(max_attendees, 25), 25)
         WHEN c.code = 'debate-watch-party' THEN least(coalesce(max_attendees, 100), 100)
         WHEN c.code IN ('town-hall', 'rally-campaign') THEN 10000
         ELSE coalesce(max_attendees, 20) END AS capacity
FROM shifts s
JOIN lookups c ON c.kind = 'category' AND c.id = s.campaign_id
JOIN shift_links l ON l.ak_event_id = s.id AND l.mobilize_id IS NOT NULL
WHERE s.zip IS NOT NULL AND hour(s.starts_at) BETWEEN 6 AND 21 AND {condition}
"""


def build_shift_copy_sql(catalog_sql: str) -> str:
    """Build a query for the message text of the shifts selected by ``catalog_sql``."""
    return build_query(
        r"""
SELECT e.event_id, e.mobilize_id,
    trim(regexp_replace(s.venue, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS venue1,
    coalesce(c.ak_title, replace(s.title, '!', '')) AS event_title1,
    CASE WHEN c.combo IS NOT NULL THEN c.combo
         WHEN s.venue <> 'Private venue' AND NOT contains(upper(s.venue), 'TBD')
         THEN 'We''ll meet at ' || if(s.venue = 'Unnamed venue', '', venue1 || ' at ')
              || s.address1 || '.' END AS combo_meal1,
    '/event/mobilize/' || e.mobilize_id AS link1,
    l.mobilize_timeslot_id, l.van_event_van_id, l.van_timeslot_id
FROM chosen e
JOIN shifts s ON s.id = e.event_id
JOIN shift_links l ON l.ak_event_id = e.event_id AND l.mobilize_id = e.mobilize_id
LEFT JOIN job_requests c ON c.kind = 'copy' AND c.mobilize_id = e.mobilize_id
QUALIFY 1 = row_number() OVER (PARTITION BY e.event_id, e.mobilize_id
    ORDER BY c.request_id, l.mobilize_timeslot_id, l.van_event_van_id, l.van_timeslot_id)
""",
        chosen=catalog_sql,
    )


ELIGIBLE_SHIFTS = catalog("s.status = 'active' AND s.is_approved AND NOT s.is_private")

REQUESTED_SHIFTS = build_query(
    """
SELECT event_id, c.mobilize_id, request_id, job_id, kind,
    if(coalesce(distance, 0) = 0, 20, distance) AS radius, r.capacity,
    attendee_count, event_zip, event_state, starts_at
FROM covered c JOIN job_requests r USING (request_id)
""",
    eligible=ELIGIBLE_SHIFTS,
    covered="""
SELECT e.*, r.request_id FROM eligible e
JOIN job_requests r ON r.kind = 'signup' AND r.mobilize_id = e.mobilize_id
UNION ALL
SELECT e.*, r.request_id FROM eligible e
JOIN job_requests r ON r.kind = 'bulk' AND r.ak_event_id = e.event_id
""",
)
SIGNUP_SHIFTS = f"SELECT * FROM ({REQUESTED_SHIFTS}) WHERE kind = 'signup'"
BULK_SHIFTS = f"SELECT * FROM ({REQUESTED_SHIFTS}) WHERE kind = 'bulk'"
WEEKLY_SHIFTS = (
    f"{SIGNUP_SHIFTS} AND starts_at::DATE BETWEEN '2020-02-25' AND '2020-03-02'"
)

MERGED_SHIFTS = f"""
SELECT DISTINCT q.event_id, q.mobilize_id, c.label AS event_category,
    c.code AS event_category_name, r.ak_title AS event_title, s.city AS event_city, q.event_zip,
    q.event_state, s.address1, s.venue, s.starts_at::DATE AS event_date, s.status, s.campaign_id,
    q.radius, q.capacity, r.combo, r.event1_link AS event_link, r.van_event_van_id,
    r.mobilize_timeslot_id, r.van_timeslot_id, q.attendee_count, s.starts_at AS event_start,
    q.job_id
FROM ({REQUESTED_SHIFTS}) q
JOIN job_requests r USING (request_id)
JOIN shifts s ON s.id = q.event_id
JOIN lookups c ON c.id = s.campaign_id
"""

EXTRACT_EVENT_IDS = build_query(
    """
SELECT request_id, mobilize_id, count(*) AS mentions,
    mobilize_id IN (SELECT mobilize_id FROM shift_links WHERE mobilize_id IS NOT NULL) AS known
FROM numbers GROUP BY request_id, mobilize_id
""",
    runs="""
SELECT request_id, unnest(regexp_extract_all(notes, '/(event|mobilize)/([0-9]+)', 2)) AS digits
FROM job_requests
""",
    numbers="SELECT request_id, digits::BIGINT AS mobilize_id FROM runs WHERE length(digits) <= 18",
)

FILTERED_SHIFTS = build_query(
    """
SELECT filter_name, event_id, mobilize_id
FROM tested UNPIVOT (passes FOR filter_name IN (date_range, date_abs, campaign_id_in,
    campaign_name, state_in, state_not_in, state_eq, ak_id_in, mob_id_in, combined))
WHERE passes
""",
    tested=f"""
SELECT *, date_range AND state_in AND mob_id_in AS combined FROM (
    SELECT event_id, mobilize_id,
        e.starts_at BETWEEN {NOW} + INTERVAL 1 DAY AND {NOW} + INTERVAL 7 DAY AS date_range,
        e.starts_at::DATE BETWEEN '2020-02-19' AND '2020-02-25' AS date_abs,
        campaign_id IN (11, 15, 17) AS campaign_id_in,
        category_name = 'debate-watch-party' AS campaign_name,
        event_state IN ('BR', 'CL') AS state_in,
        event_state NOT IN ('BR', 'CL') AS state_not_in,
        event_state = 'DU' AS state_eq,
        event_id IN (SELECT ak_event_id FROM job_requests WHERE kind = 'bulk') AS ak_id_in,
        mobilize_id IN (SELECT mobilize_id FROM ({EXTRACT_EVENT_IDS})) AS mob_id_in
    FROM ({ELIGIBLE_SHIFTS}) e JOIN shifts ON id = event_id)
""",
)

PENDING_JOB_SHIFTS = f"""
SELECT job_id, request_id, event_id, mobilize_id, radius, capacity, event_state, starts_at
FROM ({SIGNUP_SHIFTS}) q
WHERE job_id NOT IN (SELECT job_id FROM ledger) AND NOT EXISTS (
    SELECT 1 FROM job_requests newer
    WHERE newer.kind = 'signup' AND newer.job_id = q.job_id
        AND newer.mobilize_id = q.mobilize_id AND newer.request_id > q.request_id)
"""

REQUEST_LISTING = """
SELECT job_id, request_id, mobilize_id, distance, capacity, earliest, latest, ak_title AS title,
    combo, 'go.example' || event1_link AS link
FROM job_requests WHERE kind = 'signup'
"""

SHIFT_LABELS = f"""
SELECT s.id AS event_id, st.label AS state1, strftime(starts_at, '%A, %b %-d') AS day1,
    strftime(starts_at, '%-I:%M %p') AS time1, {title_case("city")} AS city1,
    {title_case("replace(c.label, '-', ' ')")} AS event_category1
FROM shifts s
LEFT JOIN lookups st ON st.kind = 'state' AND st.code = s.state
LEFT JOIN lookups c ON c.kind = 'category' AND c.id = s.campaign_id
"""

SHIFT_COPY = build_shift_copy_sql(ELIGIBLE_SHIFTS)
