"""Reference SQL for the job in ``muster.jobs.models`` that produces exact results."""

from muster.jobs.sql.common import build_query

INVITATIONS = """
SELECT table_name, external_id, ak_event_id, c.code AS category_name,
    bool_or(accepted) AS accepted, min(texted_at) AS texted_at, min(distance) AS distance
FROM past_lists p
LEFT JOIN shifts s ON s.id = p.ak_event_id
LEFT JOIN lookups c ON c.kind = 'category' AND c.id = s.campaign_id
LEFT JOIN zip_pairs ON zip_1 = s.zip AND zip_2 = p.zip
WHERE external_id IS NOT NULL AND ak_event_id IS NOT NULL
    AND p.texted_at IS NOT NULL AND p.accepted IS NOT NULL
GROUP BY ALL
"""

ACCEPTANCE_BY_SEGMENT = build_query(
    """
SELECT category_name,
    CASE WHEN distance <= 5 THEN 'near' WHEN distance <= 20 THEN 'middle'
         WHEN distance > 20 THEN 'far' ELSE 'unknown' END AS band,
    count(*) AS invitations, count(*) FILTER (accepted) AS acceptances,
    acceptances / invitations AS rate, rate / 0.01 AS times_assumed
FROM invited GROUP BY category_name, band
""",
    invited=INVITATIONS,
)
