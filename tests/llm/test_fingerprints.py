"""Test that fingerprints measure the text overlap between documents. All texts are synthetic."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from muster.llm.arrays import flat_bytes, hash_spans
from muster.llm.fingerprints import (
    ENTROPY_LEVELS,
    WINDOW_BYTES,
    compute_entropy_levels,
    fingerprint,
    compute_rarity_ranks,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows

RNG = random.Random(1)
A, B, C = (random_words(RNG, 3000) for _ in range(3))


@pytest.fixture(scope="module")
def rarity(spark):
    return compute_rarity_ranks(
        with_conflicting_columns(documents(spark, [A, B, C, *EDGE_CASE_TEXTS]), "level")
    )


def test_rolling_entropy_matches_per_window_entropy():
    texts = [A[:200], "a" * 40, "short", "", bytes(range(48, 90)).decode()]
    expected = []
    for data in (text.encode() for text in texts):
        for window in (
            data[start : start + WINDOW_BYTES] for start in range(len(data))
        ):
            entropy = -sum(
                n / WINDOW_BYTES * math.log2(n / WINDOW_BYTES)
                for n in Counter(window).values()
            )
            expected.append(
                200 * entropy if len(window) == WINDOW_BYTES else ENTROPY_LEVELS
            )
    assert compute_entropy_levels(*flat_bytes(pa.array(texts))) == pytest.approx(
        expected, abs=1.01
    )


def test_most_common_level_ranks_last_except_for_low_entropy_levels(rarity):
    level_counts = Counter(
        compute_entropy_levels(*flat_bytes(pa.array([A, B, C]))).tolist()
    )
    assert (
        rarity[level_counts.most_common(1)[0][0]]
        == rarity[200:].max()
        < rarity[:200].min()
    )


def test_similarity_reflects_text_overlap(spark, rarity):
    long_text = random_words(RNG, 100_000)
    cases = [
        (A, A, 1, 1),
        (A, B, 0, 0.02),
        (A + B, A + C, 0.4, 0.6),
        (A + B, C + A, 0.25, 0.6),
        (A, A[:9000] + "changed" + A[9000:], 0.9, 0.9999),
        (long_text, long_text[:-200] + B[:200], 0.99, 0.99999),
        (long_text, "a few words", 0, 0.01),
        ("tiny", "tinz", 0, 0),
        ("a" * 500, "b" * 500, 0, 0),
        (None, "", 1, 1),
        ("", "a", 0, 0),
    ]
    texts, other_texts, *_ = zip(*cases)
    left = fingerprint("text", rarity)
    right = fingerprint("other", rarity)
    docs = documents(spark, texts, other=other_texts)
    for doc_id, score, reverse_score in rows(
        docs,
        "doc_id",
        fingerprint_similarity(left, right),
        fingerprint_similarity(right, left),
    ):
        assert cases[doc_id][2] <= score == reverse_score <= cases[doc_id][3], doc_id


def reference_bloom_filters(text, rarity):
    """Return the Bloom filters as sets of bits, selecting features by sliding-window voting."""
    data, offsets = flat_bytes(pa.array([text]))
    ranks = [
        rarity[level]
        for level in compute_entropy_levels(data, offsets)
        if level < ENTROPY_LEVELS
    ]
    windows = (
        range(max(n, 0), min(n + WINDOW_BYTES, len(ranks)))
        for n in range(1 - WINDOW_BYTES, len(ranks))
    )
    votes = Counter(
        min(positions, key=ranks.__getitem__) for positions in windows if positions
    )
    starts = sorted(start for start in votes if votes[start] >= 8) if ranks else [0]
    hashes = hash_spans(
        data, np.array(starts), np.full(len(starts), min(WINDOW_BYTES, len(data)))
    )
    chunks = (
        hashes[offset : offset + 160].tolist() for offset in range(0, len(starts), 160)
    )
    return [
        {(feature_hash >> 11 * n) % 2048 for feature_hash in chunk for n in range(5)}
        for chunk in chunks
    ]


def reference_similarity(left, right):
    def estimate_overlap(a, b):
        p, q = len(a) / 2048, len(b) / 2048
        excess_bits = len(a & b) - 2048 * p * q
        is_significant = excess_bits > 2 + 4.5 * math.sqrt(
            2048 * p * q * (1 - p) * (1 - q)
        )
        return excess_bits / (1 - max(p, q)) if is_significant else 0

    directions = [(left, right), (right, left)]
    total_overlap = sum(
        max(estimate_overlap(a, b) for b in target)
        for source, target in directions
        for a in source
    )
    return min(total_overlap / sum(map(len, left + right)), 1)


def test_fingerprints_and_similarity_match_python_reference(spark, rarity):
    texts = [
        A,
        A[:9000] + B[:9000],
        B[:3000] + A[:500],
        A[:31],
        A[:32],
        A[:40],
        "é" * 99,
    ]
    docs = documents(spark, texts, other=[A] * len(texts))
    left = fingerprint("text", rarity)
    right = fingerprint("other", rarity)
    for text, digest, similarity in rows(
        docs, "text", left, fingerprint_similarity(left, right)
    ):
        bits = np.unpackbits(np.frombuffer(base64.b64decode(digest), np.uint8)).reshape(
            -1, 2048
        )
        assert [set(np.flatnonzero(bloom_filter)) for bloom_filter in bits] == (
            expected_filters := reference_bloom_filters(text, rarity)
        )
        assert similarity == pytest.approx(
            reference_similarity(expected_filters, reference_bloom_filters(A, rarity))
        )


def test_fingerprint_is_independent_of_adjacent_rows(spark, rarity):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "ab" * 100,
        *(A[:size] for size in (31, 32, 33, 500)),
        B,
    ]
    shuffled = random.Random(2).sample(texts * 8, 8 * len(texts))
    distinct_rows = dict.fromkeys(
        rows(documents(spark, shuffled), "text", fingerprint("text", rarity))
    )
    assert len(distinct_rows) == len(texts)
    assert all(bool(text) == bool(digest) for text, digest in distinct_rows)


def test_empty_corpus_ranks_high_entropy_first(spark):
    rarity = compute_rarity_ranks(documents(spark, []))
    assert rarity.tolist() == list(reversed(range(ENTROPY_LEVELS)))
    assert rows(documents(spark, []), fingerprint("text", rarity)) == []
