"""Reference SQL for the jobs in ``muster.jobs.geography``."""

from muster.jobs.sql.allocation import QUOTAS, join_within_radius
from muster.jobs.sql.common import NOW, build_query
from muster.jobs.sql.people import SUPPORTER_AUDIENCE
from muster.jobs.sql.shifts import ELIGIBLE_SHIFTS, REQUESTED_SHIFTS

_OPEN_SHIFTS = (
    f"FROM ({ELIGIBLE_SHIFTS}) WHERE starts_at > {NOW} AND capacity > attendee_count"
)

REQUEST_DIAGNOSIS = build_query(
    """
SELECT *,
    CASE WHEN named_shifts = 0 THEN 'no_shift' WHEN usable_shifts = 0 THEN 'not_eligible'
         WHEN open_shifts = 0 THEN 'full' WHEN people = 0 THEN 'nobody_in_range'
         ELSE 'ok' END AS verdict
FROM counted
""",
    usable=REQUESTED_SHIFTS,
    unfilled="FROM usable WHERE capacity > attendee_count",
    reached=join_within_radius(SUPPORTER_AUDIENCE, "FROM unfilled"),
    mentioned="""
SELECT request_id, id FROM job_requests r
JOIN shift_links l USING (mobilize_id) JOIN shifts ON id = l.ak_event_id WHERE kind = 'signup'
UNION
SELECT request_id, id FROM job_requests JOIN shifts ON id = ak_event_id WHERE kind = 'bulk'
""",
    counted="""
SELECT request_id, job_id,
    (SELECT count(*) FROM mentioned WHERE request_id = r.request_id) AS named_shifts,
    (SELECT count(DISTINCT event_id) FROM usable WHERE request_id = r.request_id) AS usable_shifts,
    (SELECT count(DISTINCT event_id) FROM unfilled WHERE request_id = r.request_id) AS open_shifts,
    (SELECT count(DISTINCT external_id) FROM reached WHERE request_id = r.request_id) AS people
FROM job_requests r WHERE kind IN ('signup', 'bulk')
""",
)

RADIUS_NEEDED = build_query(
    """
SELECT event_id, quota, count(distance) AS people_in_reach,
    min(distance) FILTER (as_near >= quota) AS needed_miles,
    min(as_near) FILTER (as_near >= quota) AS people_within
FROM wanted LEFT JOIN neighbours USING (event_id) GROUP BY event_id, quota
""",
    wanted=f"FROM ({QUOTAS}) WHERE quota > 0",
    neighbours=f"""
SELECT event_id, min(distance) AS distance,
    count(*) OVER (PARTITION BY event_id ORDER BY min(distance)) AS as_near
FROM wanted JOIN zip_pairs ON zip_1 = event_zip JOIN ({SUPPORTER_AUDIENCE}) ON zip = zip_2
GROUP BY event_id, external_id
""",
)

EVENT_DESERTS = build_query(
    "SELECT * FROM homes WHERE nearest_distance IS NULL OR nearest_distance > 20",
    served=f"SELECT zip_2, distance FROM zip_pairs JOIN ({_OPEN_SHIFTS}) ON event_zip = zip_1",
    homes=f"""
SELECT zip, count(DISTINCT external_id) AS supporters,
    (SELECT min(distance) FROM served WHERE zip_2 = zip) AS nearest_distance
FROM ({SUPPORTER_AUDIENCE}) WHERE zip IN (SELECT zip_2 FROM zip_pairs) GROUP BY zip
""",
)

STALE_INVITATIONS = build_query(
    """
SELECT stale.*, event_id AS new_event_id, distance
FROM stale LEFT JOIN nearby ON zip_2 = zip
QUALIFY 1 = row_number() OVER (PARTITION BY table_name, cell, zip, ak_event_id
    ORDER BY distance, starts_at, event_id)
""",
    stale=f"""
SELECT DISTINCT table_name, cell, zip, ak_event_id FROM past_lists
WHERE event_date > '2020-02-24' AND cell IS NOT NULL AND ak_event_id IS NOT NULL
    AND ak_event_id NOT IN (SELECT event_id FROM ({ELIGIBLE_SHIFTS}))
""",
    nearby=f"FROM ({_OPEN_SHIFTS}) JOIN zip_pairs ON zip_1 = event_zip WHERE distance <= 20",
)
