"""Case conversion, whitespace normalization and pattern matching for user-entered text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

WORD_CHARACTER = r"[\p{L}\p{N}]"
OTHER_CHARACTER = r"[^\p{L}\p{N}]"

# Maps lowercase accented letters in the Latin Unicode blocks to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
}


def capitalize(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return concat(upper(F.substring(text, 1, 1)), substr(text, lit(2)))


def title_case(text: Column) -> Column:
    """Lowercase ``text``, then capitalize every run of letters and digits.

    Unlike ``initcap``, any other character is a word boundary: ``o'NEIL-roe`` gives ``O'Neil-Roe``.
    """
    lowercased = lower(text)
    leading_separators = regexp_extract(lowercased, rf"\A{OTHER_CHARACTER}*", 0)
    words = regexp_extract_all(
        lowercased, lit(f"{WORD_CHARACTER}+{OTHER_CHARACTER}*"), 0
    )
    return when(text.rlike(r"\A[A-Za-z]*\z"), capitalize(lowercased)).otherwise(
        concat(leading_separators, array_join(transform(words, capitalize), ""))
    )


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def normalize_for_matching(text: Column) -> Column:
    """Normalize ``text`` to lowercase, unaccented letters and digits for comparing spellings."""
    alphanumeric = regexp_replace(lower(text), f"{OTHER_CHARACTER}+", "")
    return translate(
        alphanumeric,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )


def normalize_zip(raw_zip: Column) -> Column:
    """Strip whitespace and any ZIP+4 extension from a ZIP code, and restore leading zeros."""
    digits = nullif(
        regexp_extract(raw_zip, r"\A\s*([0-9]+)(-[0-9]*)?\s*\z", 1), lit("")
    )
    return when(length(digits) < 5, lpad(digits, 5, "0")).otherwise(digits)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains a literal substring, ignoring case; null for null input."""
    return text.rlike("(?iu)" + re.escape(substring))


def matches_any(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether ``text`` fully matches any of ``patterns``, ignoring case.

    ``%`` matches any string and ``_`` matches one character. All other characters are literal,
    including the backslash that ``LIKE`` would treat as an escape.
    """
    if not patterns:
        return lit(False)
    return text.rlike(rf"(?isu)\A(?:{'|'.join(map(_wildcard_to_regex, patterns))})\z")


def pattern_to_regex(pattern: Column) -> Column:
    """Convert a column of wildcard patterns to regexes, using the ``matches_any`` syntax."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    with_char_wildcards = translate(escaped, "_", ".")
    with_atomic_groups = regexp_replace(
        with_char_wildcards, "%([^%]*)(?=%)", "(?>.*?$1)"
    )
    return concat(
        lit(r"(?isu)\A"), replace(with_atomic_groups, lit("%"), lit(".*")), lit(r"\z")
    )


def _wildcard_to_regex(pattern: str) -> str:
    head, *rest = (re.escape(part).replace("_", ".") for part in pattern.split("%"))
    if not rest:
        return head
    # Atomic groups match each inner part's first occurrence to avoid backtracking on long names.
    return head + "".join(f"(?>.*?{part})" for part in rest[:-1]) + ".*" + rest[-1]
