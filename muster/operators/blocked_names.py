"""Match first names against any number of blocklist patterns with ``%`` and ``_`` wildcards."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    length,
    lit,
    regexp_like,
    right,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
)

from muster.functions.text import matches_any, pattern_to_regex
from muster.operators.skew import salted_join

_MAX_INLINE_PATTERNS = 500
_NGRAM_LENGTH = 6
# Translation table for characters that match a lowercase ASCII letter case-insensitively.
_CASE_FOLD_FROM = string.ascii_uppercase + "İıKſ"
_CASE_FOLD_TO = string.ascii_lowercase + "iiks"


def mark_blocked(people: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``is_blocked``: whether ``first_name`` matches any ``name_pattern`` in ``patterns``.

    A short pattern list is inlined as one expression. A longer one is joined to the distinct
    names, which reads ``people`` several times. Both strategies give the same result.
    """
    inline_patterns = [
        row.name_pattern for row in patterns.take(_MAX_INLINE_PATTERNS + 1)
    ]
    if len(inline_patterns) <= _MAX_INLINE_PATTERNS:
        flagged = people.withColumn(
            "is_blocked", matches_any(col("first_name"), sorted(inline_patterns))
        )
    else:
        blocked = find_matching_names(people, patterns).selectExpr(
            "first_name", "true AS is_blocked"
        )
        flagged = salted_join(people, blocked.distinct(), ["first_name"], "left")
    return flagged.fillna(False, ["is_blocked"])


def find_matching_names(people: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each distinct ``first_name`` with every row of ``patterns`` that it matches.

    A pattern's join key (``clue``) is the trailing n-gram of its longest literal ASCII run. Only
    names containing it can match, so candidate pairs come from an equi-join on the names' n-grams.
    """
    literals = split(_fold_case("name_pattern"), r"[%_\P{ASCII}]")
    longest = array_max(
        transform(literals, lambda run: struct(length(run), run.alias("run")))
    )
    keyed_patterns = patterns.select(
        "name_pattern",
        pattern_to_regex(col("name_pattern")).alias("regex"),
        right(longest.run, lit(_NGRAM_LENGTH)).alias("clue"),
    )
    names = people.select("first_name").dropna().distinct()
    name_ngrams = (
        names.withColumn("folded", _fold_case("first_name"))
        .withColumn("start", explode(sequence(lit(1), length("folded") + 1)))
        .withColumn("size", explode(sequence(lit(0), lit(_NGRAM_LENGTH))))
        .select("first_name", substr("folded", "start", "size").alias("clue"))
        .distinct()
    )
    candidates = name_ngrams.join(keyed_patterns, "clue")
    return candidates.filter(regexp_like("first_name", "regex")).select(
        "first_name", "name_pattern"
    )


def _fold_case(column: str) -> Column:
    return translate(column, _CASE_FOLD_FROM, _CASE_FOLD_TO)
