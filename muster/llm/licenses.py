"""Licence detection with a positional index of rare words, using only Spark SQL functions.

A single pass over the texts records the positions of all template words. Each template is indexed
by its anchors: the keywords with the highest inverse document frequency in the corpus. Each anchor
hit in a document implies a start position for the template. Positions on which all anchors agree
are checked for the template's key phrases and scored by the fraction of its words found at their
expected positions. When notices overlap, the more specific one wins, so a restrictive licence is
not also reported as a permissive one whose name is a prefix of its own. Texts are never shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from muster.llm.corpus import select_id_and_text, deduplicate_by_id, require
from muster.llm.license_templates import MARKERS, NOTICES, Template
from muster.storage.scratch import materialize

# Any non-alphanumeric ASCII character is a word delimiter.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Kelvin sign is the only non-ASCII character that lowercases to a plain ASCII letter.
_KELVIN, _NOT_A_LETTER = "K", "�"
_NUM_ANCHORS = 2
_SEGMENT_WORDS = 32
_TEMPLATE_ENTRY_SCHEMA = (
    "template: int, label: string, is_marker: boolean, "
    "wording: array<string>, key_places: array<int>, anchors: array<int>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = MARKERS + NOTICES,
    min_score: float = 0.6,
) -> DataFrame:
    """Aggregate the matches from ``find_notices`` into one row per document.

    ``n_words`` is the word count. ``n_base`` is the number of marker matches, and ``first_word``
    and ``last_word`` are their first and last start positions, or null if there are none.
    ``base_labels`` lists the matched marker labels and ``labels`` lists all matched labels, both
    sorted and comma-separated. ``score`` is the best match score, or 0 if nothing matches. A null
    or empty text has no words and no labels.
    """
    index, notices = _scan(docs, templates, min_score)
    marker = when(col("is_marker"), struct("start", "label"))
    match_summary = notices.groupBy("doc_id").agg(
        count(marker).alias("n_base"),
        F.min(marker.start).alias("first_word"),
        F.max(marker.start).alias("last_word"),
        array_join(array_sort(collect_set(marker.label)), ",").alias("base_labels"),
        array_join(array_sort(collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    scanned = index.select("doc_id", "n_words").join(match_summary, "doc_id", "left")
    return scanned.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = MARKERS + NOTICES,
    min_score: float = 0.6,
) -> DataFrame:
    """Return one row per match with ``doc_id``, ``label``, ``is_marker``, ``start`` and ``score``.

    ``start`` is a zero-based word position. ``score`` is the fraction of template words found at
    their expected positions, and must be at least ``min_score``. Matching is case-insensitive, and
    every marker occurrence in the full text is reported. A non-marker match is dropped if each of
    its keywords is also a keyword of a match with more keywords; ties are all kept. Documents are
    keyed by id (see the package docstring), and other columns are ignored.
    """
    return _scan(docs, templates, min_score)[1]


def _scan(
    docs: DataFrame, templates: Sequence[Template], min_score: float
) -> tuple[DataFrame, DataFrame]:
    require(bool(templates), "give at least one template")
    entries = [
        _build_template_entry(template_id, template)
        for template_id, template in enumerate(templates)
    ]
    vocabulary = {word for entry in entries for word in entry["wording"]}
    index = materialize(_build_positional_index(docs, vocabulary), "licence-words")

    doc_words = index.select(explode(array_distinct("known.word")).alias("word"))
    doc_frequencies = dict(doc_words.groupBy("word").count().collect())
    entries = [_with_anchors(entry, doc_frequencies) for entry in entries]
    return index, _keep_most_specific(
        _verify_matches(_align_templates(index, entries), min_score)
    )


def _build_template_entry(template_id: int, template: Template) -> dict:
    """Tokenize a template and record the word positions covered by its key phrases."""
    words = _split_words(template.wording)
    phrases = template.key_phrases or [template.wording]
    keyword_positions = set()
    for phrase in map(_split_words, phrases):
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        require(
            bool(phrase and starts),
            f"{template.label}: key phrases must be in the wording",
        )
        keyword_positions.update(range(starts[0], starts[0] + len(phrase)))
    return {
        "template": template_id,
        "label": template.label,
        "is_marker": not template.key_phrases,
        "wording": words,
        "key_places": sorted(keyword_positions),
    }


def _with_anchors(entry: dict, doc_frequencies: Mapping[str, int]) -> dict:
    """Add ``anchors``, the positions of the template's rarest keywords, rarest first."""
    ranked_positions = sorted(
        entry["key_places"],
        key=lambda pos: doc_frequencies.get(entry["wording"][pos], 0),
    )
    return {**entry, "anchors": ranked_positions[:_NUM_ANCHORS]}


def _build_positional_index(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return each document's ``n_words`` and ``known``, its vocabulary words with positions."""
    lowercased = lower(replace("text", lit(_KELVIN), lit(_NOT_A_LETTER)))
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    tokenized = select_id_and_text(deduplicate_by_id(docs)).select("doc_id", words)
    positions = F.filter(
        sequence(lit(0), size("words")), lambda pos: get("words", pos).isin(*vocabulary)
    )
    postings = transform(positions, lambda pos: _make_posting(pos, get("words", pos)))
    n_words = size("words").cast("long")
    return tokenized.select("doc_id", n_words.alias("n_words"), postings.alias("known"))


def _align_templates(index: DataFrame, entries: list[dict]) -> DataFrame:
    """Find start positions where all of a template's anchors match.

    ``found`` holds the indexed words in each candidate span. Documents are searched in overlapping
    segments, so the cost per hit is independent of document length. Segments that contain no
    template's rarest anchor are skipped.
    """
    max_template_len = max(len(entry["wording"]) for entry in entries)
    anchors = [[entry["wording"][pos] for pos in entry["anchors"]] for entry in entries]
    rarest_anchors = {words[0] for words in anchors}
    all_anchors = set().union(*anchors)

    def build_segment(start: Column) -> Column:
        context = F.slice(
            "known",
            greatest(start - max_template_len, lit(1)),
            _SEGMENT_WORDS + 2 * max_template_len,
        )
        segment_postings = F.slice("known", start, _SEGMENT_WORDS)
        hits = F.filter(
            segment_postings, lambda posting: posting.word.isin(*all_anchors)
        )
        return struct(hits.alias("hits"), context.alias("nearby"))

    def has_rarest_anchor(column: str) -> Column:
        return exists(column, lambda posting: posting.word.isin(*rarest_anchors))

    segment_starts = sequence(lit(1), size("known") + 1, lit(_SEGMENT_WORDS))
    hits = (
        index.filter(has_rarest_anchor("known"))
        .select("doc_id", inline(transform(segment_starts, build_segment)))
        .filter(has_rarest_anchor("nearby"))
        .select("doc_id", "nearby", inline("hits"))
    )
    entries_array = from_json(
        lit(json.dumps(entries)), f"array<struct<{_TEMPLATE_ENTRY_SCHEMA}>>"
    )
    templates = index.sparkSession.range(1, numPartitions=1).select(
        inline(entries_array)
    )
    postings = templates.withColumn("offset", explode("anchors"))
    postings = broadcast(postings.withColumn("word", expr("wording[offset]")))
    words_in_span = expr(
        "filter(nearby, placed -> placed.at >= start AND placed.at < stop)"
    )
    return (
        hits.join(postings, "word")
        .withColumn("start", col("at") - col("offset"))
        .withColumn("stop", col("start") + size("wording"))
        .groupBy("doc_id", "start", *templates.columns)
        .agg(count("*").alias("votes"), any_value(words_in_span).alias("found"))
        .filter(col("votes") == size("anchors"))
    )


def _verify_matches(candidates: DataFrame, min_score: float) -> DataFrame:
    match_flags = transform(
        "wording",
        lambda word, pos: array_contains(
            "found", _make_posting(col("start") + pos, word)
        ),
    )
    has_key_phrases = forall("key_places", lambda pos: get("in_place", pos))
    score = size(array_remove("in_place", False)) / size("wording")
    return (
        candidates.withColumn("in_place", match_flags)
        .filter(has_key_phrases & (score >= min_score))
        .withColumn("score", score)
    )


def _keep_most_specific(matches: DataFrame) -> DataFrame:
    """Keep all markers, plus matches that are the most specific for at least one keyword."""
    keyword_matches = matches.withColumn("key_place", explode("key_places"))
    # Each window partition has at most one row per template keyword, regardless of document length.
    position_window = Window.partitionBy(
        "doc_id", col("start") + col("key_place"), "is_marker"
    )
    num_keywords = size("key_places")
    should_keep = col("is_marker") | (
        num_keywords == F.max(num_keywords).over(position_window)
    )
    return (
        keyword_matches.withColumn("prevails", should_keep)
        .filter("prevails")
        .select("doc_id", "label", "is_marker", "start", "score", "template")
        .distinct()
        .withColumn("start", greatest("start", lit(0)).cast("long"))
        .drop("template")
    )


def _make_posting(position: Column, word: Column) -> Column:
    return struct(position.alias("at"), word.alias("word"))


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.replace(_KELVIN, _NOT_A_LETTER).lower())
