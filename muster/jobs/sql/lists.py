"""Reference SQL for the jobs in ``muster.jobs.lists``."""

from muster.jobs.sql.common import ASKS, LISTED_PHONES, NOW, PHONE_KEY, build_query
from muster.jobs.sql.shifts import WEEKLY_SHIFTS

ACTIVE_EXCLUSION_LISTS = f"""
SELECT table_name, max(event_date) AS last_event_date,
    (SELECT count(*) FROM past_lists p WHERE p.table_name = ledger.table_name) AS list_rows
FROM ledger
WHERE table_name <> 't20200224_field_week' AND event_date >= '2020-02-25'
    AND (state = 'NATL' OR state IN (SELECT event_state FROM ({WEEKLY_SHIFTS})))
GROUP BY table_name
"""

_IS_EXCLUDED = f"""(contains(table_name, 'EXCLUSION')
    OR table_name IN (SELECT table_name FROM ({ACTIVE_EXCLUSION_LISTS})))"""

EXCLUDED_PHONES = f"""
SELECT phone, count(*) AS lists FROM ({LISTED_PHONES}) WHERE {_IS_EXCLUDED} GROUP BY phone
"""

UNUSABLE_EXCLUSION_CELLS = f"""
SELECT table_name, cell,
    CASE WHEN coalesce(cell, '') = '' THEN 'empty' WHEN length(cell) < 10 THEN 'too_short'
         ELSE 'not_digits' END AS reason,
    count(*) AS row_count
FROM past_lists WHERE {PHONE_KEY} IS NULL AND {_IS_EXCLUDED} GROUP BY ALL
"""

EXCLUSION_BREACHES = build_query(
    """
SELECT b.later AS table_name, mine.phone, count(*) AS earlier_lists,
    first(b.earlier ORDER BY b.pulled_at, b.earlier) AS first_list
FROM binds b
JOIN listed mine ON mine.table_name = b.later
JOIN listed theirs ON theirs.table_name = b.earlier AND theirs.phone = mine.phone
GROUP BY b.later, mine.phone
""",
    listed=LISTED_PHONES,
    timed="SELECT *, min(created_at) OVER (PARTITION BY table_name) AS pulled_at FROM ledger",
    binds="""
SELECT DISTINCT e.table_name AS earlier, e.pulled_at, l.table_name AS later
FROM timed e JOIN timed l ON e.pulled_at < l.pulled_at
WHERE e.event_date::TIMESTAMP > l.pulled_at AND (e.state = 'NATL' OR e.state = l.state)
""",
)

LEDGER_AUDIT = """
SELECT *,
    CASE WHEN pulls = 0 THEN 'unrecorded' WHEN list_rows = 0 THEN 'no_rows'
         WHEN pulls > 1 THEN 'recorded_again' ELSE 'ok' END AS finding
FROM (
    SELECT table_name,
        (SELECT count(*) FROM past_lists WHERE table_name = n.table_name) AS list_rows,
        (SELECT count(DISTINCT created_at) FROM ledger WHERE table_name = n.table_name) AS pulls,
        (SELECT max(event_date) FROM ledger WHERE table_name = n.table_name) AS last_event_date
    FROM (SELECT table_name FROM past_lists UNION SELECT table_name FROM ledger) n)
"""

LIST_OVERLAP = build_query(
    """
SELECT a.table_name AS list_a, b.table_name AS list_b, a.size AS phones_a, b.size AS phones_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.phone = b.phone AND a.table_name < b.table_name
GROUP BY 1, 2, 3, 4
""",
    sized=f"SELECT *, count(*) OVER (PARTITION BY table_name) AS size FROM ({LISTED_PHONES})",
)

WEEKLY_ASK_SATURATION = build_query(
    """
SELECT week_start, asks, count(*) AS phones,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share, asks > 2 AS over_goal
FROM per_phone GROUP BY week_start, asks
""",
    per_phone=f"""
SELECT date_trunc('week', asked_at)::DATE AS week_start, phone, count(*) AS asks
FROM ({ASKS}) GROUP BY ALL
""",
)

COPY_REVIEW = """
SELECT table_name, event_title1, venue1, address1, combo_meal1, count(*) AS recipients,
    min(event_date) AS first_day, max(event_date) AS last_day, count(DISTINCT city1) AS cities
FROM past_lists GROUP BY ALL
"""

PATCH_LIST_COPY = build_query(
    """
SELECT * REPLACE (
    CASE WHEN venue1 <> 'Private venue'
         THEN 'We''ll meet at ' || if(venue1 = 'Unnamed venue', '', venue1 || ' at ')
              || address1 || '.' END AS combo_meal1)
FROM renamed
""",
    renamed="""
SELECT * EXCLUDE (texted_at, accepted) REPLACE (
    if(contains(lower(venue1), 'hq'), 'the Field Office', venue1) AS venue1,
    if(contains(lower(event_title1), 'debate'), 'Debate Watch Party', event_title1) AS event_title1)
FROM past_lists
""",
)

EXPORT_LIST_CSV = """
SELECT nullif(table_name, '') AS table_name, nullif(external_id, '') AS external_id,
    nullif(firstname, '') AS firstname, nullif(lastname, '') AS lastname,
    nullif(cell, '') AS cell, nullif(zip, '') AS zip, ak_event_id, event_date,
    nullif(city1, '') AS city1, nullif(venue1, '') AS venue1, nullif(address1, '') AS address1,
    nullif(event_title1, '') AS event_title1, nullif(combo_meal1, '') AS combo_meal1
FROM past_lists
"""

EXPORT_BY_CITY = """
SELECT nullif(city1, '') AS city1, count(*) AS row_count, count(DISTINCT table_name) AS lists,
    count(DISTINCT nullif(cell, '')) AS cells
FROM past_lists GROUP BY 1
"""

EXPORT_BY_DAY_RANGE = """
SELECT table_name, event_date, strftime(event_date, '%A, %b %-d') AS day1,
    (row_number() OVER (PARTITION BY table_name ORDER BY event_date) - 1)::INT AS day_index,
    if(day_index < 4, 1, 2) AS batch, count(*) AS row_count
FROM past_lists WHERE event_date IS NOT NULL GROUP BY table_name, event_date
"""

WITHDRAW_OPT_OUTS = build_query(
    """
SELECT table_name, count(*) AS rows_before,
    count(*) FILTER (is_barred AND texted_at IS NULL) AS withdrawn,
    rows_before - withdrawn AS rows_after,
    count(*) FILTER (is_barred AND texted_at IS NOT NULL) AS already_texted
FROM judged GROUP BY table_name
""",
    barred=f"{LISTED_PHONES} AND contains(table_name, 'EXCLUSION')",
    judged=f"""
SELECT table_name, texted_at, ({PHONE_KEY}) IN (SELECT phone FROM barred) AS is_barred
FROM past_lists WHERE NOT contains(table_name, 'EXCLUSION')
""",
)

SETTLE_DOUBLE_BOOKINGS = build_query(
    """
SELECT table_name, count(*) AS rows_before,
    count(*) FILTER (is_barred AND texted_at IS NULL) AS withdrawn,
    rows_before - withdrawn AS rows_after,
    count(*) FILTER (is_barred AND texted_at IS NOT NULL) AS already_texted
FROM keyed LEFT JOIN verdicts USING (table_name, phone) GROUP BY table_name
""",
    keyed=f"SELECT table_name, texted_at, {PHONE_KEY} AS phone FROM past_lists",
    open_lists=f"""
SELECT table_name, min(created_at) AS pulled_at, list_append(list(state), 'NATL') AS heeds,
    list(state) FILTER (event_date > {NOW}::DATE) AS holds
FROM ledger GROUP BY table_name HAVING pulled_at <= {NOW} AND max(event_date) > {NOW}::DATE
""",
    claims="""
SELECT *, row_number() OVER (PARTITION BY phone ORDER BY pulled_at, table_name) AS turn
FROM (SELECT table_name, phone, count(texted_at) > 0 AS is_sent FROM keyed GROUP BY ALL)
JOIN open_lists USING (table_name) WHERE phone IS NOT NULL
""",
    verdicts="""
WITH RECURSIVE walk(phone, turn, table_name, is_barred, held) AS (
    SELECT phone, turn, table_name, false, holds FROM claims WHERE turn = 1
    UNION ALL
    SELECT c.phone, c.turn, c.table_name, list_has_any(w.held, c.heeds),
        if(list_has_any(w.held, c.heeds) AND NOT c.is_sent, w.held, list_concat(w.held, c.holds))
    FROM walk w JOIN claims c ON c.phone = w.phone AND c.turn = w.turn + 1)
SELECT table_name, phone, is_barred FROM walk
""",
)
