"""Tests for substring deduplication against brute-force window counts. All texts are synthetic."""

import random
from collections import Counter

import pytest

from muster.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def repeated_windows(texts, width):
    windows = {
        (doc_id, start): tuple(words[start : start + width])
        for doc_id, words in enumerate(map(words_of, texts))
        for start in range(len(words) - width + 1)
    }
    counts = Counter(windows.values())
    return sorted(position for position, words in windows.items() if counts[words] > 1)


def overlapping_corpus():
    """Build texts that branch the graph: overlapping excerpts, cycles and a two-word vocabulary."""
    rng = random.Random(1)
    source = random_words(rng, 60).split()
    excerpts = [
        source[start : start + rng.randint(4, 25)]
        for start in rng.choices(range(50), k=25)
    ]
    texts = [
        f"{random_words(rng, 9)}\n{' '.join(words)}  {random_words(rng, 2)}"
        for words in excerpts
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(12)]
    texts += [
        "z " * 6,
        "y " * 7,
        "p q r " * 30,
        "X x X x x X X",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return [
        *texts,
        *[random_words(rng, 20)] * 50,
        random_words(rng, 5000) + " " + " ".join(source),
    ]


@pytest.mark.parametrize(
    "session, width", [("spark", 6), ("strained", 9), ("spark", 1)]
)
def test_spans_cover_each_repeated_window_once(request, session, width):
    texts = overlapping_corpus()
    spans = find_repeats(
        documents(request.getfixturevalue(session), texts), width
    ).collect()
    covered = [
        (n, offset)
        for n, start, stop in spans
        for offset in range(start, stop - width + 1)
    ]
    assert sorted(covered) == repeated_windows(texts, width)


def test_span_extends_across_junctions_but_stops_at_unique_window(spark):
    texts = ["a b c d e f g h", "x a b c d e f g h y", "e f g", "a b c f g h"]
    spans = rows(find_repeats(documents(spark, texts), 3))
    assert spans == [(0, 0, 8), (1, 1, 9), (2, 0, 3), (3, 0, 3), (3, 3, 6)]


def test_removes_only_repeated_words(spark):
    texts = [
        " keep\tthis a b\nc and\n\nthat ",
        "a  b c",
        "é a b c",
        "A b c ",
        None,
        *["d e f"] * 3,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, None]), "spans", "n_words"
    )
    assert rows(remove_repeats(docs, 3)) == [
        (0, " keep\tthis and\n\nthat ", "theirs", 7, 3),
        (1, "", "theirs", 3, 3),
        (2, "é ", "theirs", 4, 3),
        (3, "A b c ", "theirs", 3, 0),
        (4, None, "theirs", 0, 0),
        (5, "d e f", "theirs", 3, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_removes_excerpt_when_source_is_duplicated_across_partitions(spark):
    sources = [[f"w{source}-{n}" for n in range(50)] for source in range(30)]
    texts = [" ".join(words[:stop]) for words in sources for stop in (40, *[50] * 12)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cleaned = remove_repeats(documents(session, texts), 35)
    assert Counter(rows(cleaned, "n_words", "n_removed")) == {
        (40, 40): 30,
        (50, 50): 360,
    }
