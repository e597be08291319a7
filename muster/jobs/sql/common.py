"""SQL expressions and helpers shared by the reference queries."""

NOW = "TIMESTAMP '2020-02-24 12:00:00'"


def build_query(body: str, **ctes: str) -> str:
    """Prefix ``body`` with a WITH clause that defines each of ``ctes`` as a materialized CTE."""
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\n{body}"


def title_case(expr: str) -> str:
    """Build an expression that lowercases ``expr`` and capitalizes each alphanumeric token."""
    return rf"""CASE WHEN {expr} = '' THEN '' ELSE array_to_string(list_transform(
        regexp_extract_all(lower({expr}), '[\pL\pN]+|[^\pL\pN]+'),
        lambda run: upper(left(run, 1)) || substr(run, 2)), '') END"""


def parse_ten_digits(expr: str) -> str:
    """Build an expression that casts ``expr`` to BIGINT if it is ten ASCII digits, else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{10}}') THEN TRY_CAST({expr} AS BIGINT) END"


def greeting_name(first_name: str, max_length: int = 99) -> str:
    """Build the greeting name expression, falling back to 'friend' for null or blocked names."""
    return f"""CASE WHEN {first_name} IS NULL OR EXISTS (
            SELECT 1 FROM lookups blocked
            WHERE blocked.kind = 'blocked_name' AND lower({first_name}) LIKE lower(blocked.code))
        THEN 'friend' ELSE {title_case(f"left({first_name}, {max_length})")} END"""


PHONE_KEY = parse_ten_digits("right(cell, 10)")
STUDENT_HASH = """CASE WHEN json_type(TRY_CAST(jsonid AS JSON), '$.student_hash') = 'VARCHAR'
    THEN nullif(json_extract_string(TRY_CAST(jsonid AS JSON), '$.student_hash'), '') END"""

LISTED_PHONES = f"""
SELECT DISTINCT table_name, {PHONE_KEY} AS phone FROM past_lists WHERE phone IS NOT NULL
"""

ASKS = f"""
SELECT table_name, {PHONE_KEY} AS phone, min(texted_at) AS asked_at
FROM past_lists WHERE phone IS NOT NULL AND texted_at IS NOT NULL GROUP BY ALL
"""
