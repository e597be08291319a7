"""Clean and canonicalize the venue names entered by hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from muster.functions.text import capitalize, normalize_for_matching
from muster.operators.skew import first_per_group, find_hot_groups, salted_join
from muster.storage.scratch import materialize

# Patterns for placeholder venue names, keyed by status.
PLACEHOLDER_PATTERNS = {
    "undecided": r"\b(tbd|tba|to be (determined|decided|announced))\b",
    "private": r"\Aprivate( (venue|residence|home|address))?\z",
    "unnamed": r"\A(unnamed( venue)?|none|n/?a|unknown|[^\p{L}\p{N}]*)\z",
}
# Canonical forms of abbreviations and acronyms, keyed by lowercase spelling.
STANDARD_WORDS = {
    "bldg": "Building",
    "ctr": "Center",
    "hq": "HQ",
    "rm": "Room",
    "univ": "University",
    "vfw": "VFW",
    "ymca": "YMCA",
    "ywca": "YWCA",
}
# Words that stay lowercase unless they start a name.
MINOR_WORDS = ("and", "at", "by", "de", "for", "in", "of", "on", "the", "to")
# Maximum ratio of edit distance to name length for two names at the same address to match.
TYPO_RATIO_THRESHOLD = 0.15


def tidy_venue(venue: Column) -> Column:
    """Collapse a venue name to one line, strip double quotes, and normalize spacing and case.

    Usable as ``Wording.clean_venue``. Intentional capitalization such as ``McKay`` or ``IBEW`` is
    preserved unless the whole name is uppercase.
    """
    text = regexp_replace(venue, r'["“”\p{Cf}]', "")
    text = regexp_replace(text, r"\h*(\v[\h\v,]*|,[\h\v,]*(?![0-9]{3}))", ", ")
    text = regexp_replace(text, r"[\h\p{Cc}]+", " ")
    text = regexp_replace(text, r"\A[ ,;:!*-]+|(?<![ ,;:!*-])[ ,;:!*-]+\z", "")
    text = when(text.rlike(r"\A\P{Ll}* \P{Ll}*\z"), lower(text)).otherwise(text)
    word_map = create_map(
        *(lit(part) for entry in STANDARD_WORDS.items() for part in entry)
    )

    def normalize_word(word: Column, index: Column) -> Column:
        lookup_key = lower(regexp_replace(word, r"\.?,?\z", ""))
        comma = regexp_extract(word, r",?\z", 0)
        return coalesce(
            concat(try_element_at(word_map, lookup_key), comma),
            when((index > 0) & lower(word).isin(*MINOR_WORDS), lower(word)),
            when(word == lower(word), capitalize(word)),
            word,
        )

    return array_join(transform(split(text, " "), normalize_word), " ")


def canonical_venues(shifts: DataFrame) -> DataFrame:
    """Return each shift's ``venue``, the ``canonical_venue`` to use in messages, and a ``status``.

    After cleaning, names with the same letters and digits map to their most common spelling. A
    name that fuzzy-matches the most common venue at the same address maps to that venue, provided
    their digits match. Placeholders get a null canonical name and a status other than ``named``.
    """
    name = coalesce(col("name"), lit(""))
    status_cases = (
        when(name.rlike(f"(?i){regex}"), status)
        for status, regex in PLACEHOLDER_PATTERNS.items()
    )
    address = concat(
        "zip", lit("|"), nullif(normalize_for_matching(col("address1")), lit(""))
    )
    cleaned = (
        shifts.select(
            col("id").alias("event_id"),
            "venue",
            address.alias("address"),
            tidy_venue(col("venue")).alias("name"),
        )
        .withColumn("status", coalesce(*status_cases, lit("named")))
        .withColumn("key", when(col("status") == "named", normalize_for_matching(name)))
    )
    cleaned = materialize(cleaned, "venues")

    top_venues = _most_common_per_key(cleaned, "address", "key").withColumnRenamed(
        "key", "usual_key"
    )
    key, top_key = col("key"), col("usual_key")
    is_typo = (levenshtein(key, top_key) <= length(top_key) * TYPO_RATIO_THRESHOLD) & (
        _numbers(key) == _numbers(top_key)
    )
    corrected = salted_join(cleaned, top_venues, ["address"], "left").withColumn(
        "key", when(is_typo & (col("count") > 1), top_key).otherwise(key)
    )
    spellings = _most_common_per_key(cleaned, "key", "name").selectExpr(
        "key", "name AS canonical_venue"
    )
    resolved = salted_join(
        corrected, spellings, ["key"], "left", find_hot_groups(cleaned, ["key"])
    )
    return resolved.select("event_id", "venue", "canonical_venue", "status")


def _most_common_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    counts = df.groupBy(key, value).count().dropna()
    return first_per_group(counts, [key], [desc("count"), value])


def _numbers(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")
