"""Tests for near-duplicate detection against an all-pairs comparison. All texts are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from muster import InvalidSetting
from muster.llm.minhash import PROBE_BITS, MultiIndex
from muster.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from muster.llm.prefixes import prefix_buckets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows


def brute_force(texts, width):
    shingles = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles.append({tuple(words[start : start + width]) for start in starts})
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingles[n]), component, n == component)
        for n, component in enumerate(components)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_words(rng, 1)
    return " ".join(words)


def edge_case_corpus():
    """Build chains of successive edits and clusters that straddle the similarity threshold."""
    rng = random.Random(1)
    chain = [random_words(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 2, 2, 3])))
    base = random_words(rng, 70)
    long_text = random_words(rng, 30_000)
    boundary_words = random_words(rng, 23).split()
    cluster = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(90)]
    cluster += [apply_random_edits(rng, member, 1) for member in cluster[:40]]
    at_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:-4]),
        " ".join(boundary_words[5:]),
    ]
    short_texts = [
        "Tiny Text",
        "tiny\ttext ",
        "TÉNY",
        "Tény",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *chain,
        *cluster,
        *at_threshold,
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 300),
        *[chain[9]] * 60,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("session, block", [("spark", 1_000_000), ("strained", 8000)])
def test_groups_match_brute_force(request, session, block):
    texts = edge_case_corpus()
    docs = documents(request.getfixturevalue(session), texts)
    groups = find_near_duplicate_groups(
        docs, SimilaritySettings(shingle_words=4, block_shingles=block)
    )
    assert rows(groups) == brute_force(texts, 4)


def templated_corpus(count):
    """Build pages sharing a 160-word template. Most add 40 words; a few are near duplicates."""
    rng = random.Random(count)
    template = random_words(rng, 160)
    suffixes = [random_words(rng, 40) for _ in range(count)]
    suffixes += [
        apply_random_edits(rng, suffix, rng.randint(4, 9)) for suffix in suffixes[:40]
    ]
    suffixes += [random_words(rng, n_words) for n_words in range(6, 36, 3)]
    return [f"{template} {suffix}" for suffix in rng.sample(suffixes, len(suffixes))]


@pytest.mark.parametrize("texts", [edge_case_corpus(), templated_corpus(250)])
def test_prefix_filter_has_no_false_negatives(strained, texts):
    similarity = SimilaritySettings(
        shingle_words=4, block_shingles=40_000, max_strays=0
    )
    groups = find_near_duplicate_groups(documents(strained, texts), similarity)
    assert rows(groups) == brute_force(texts, 4)


def test_similar_pairs_share_a_prefix_bucket_and_templated_pages_have_none(spark):
    rng = random.Random(4)
    meets_threshold = SimilaritySettings().is_met
    word_sets = [
        set(rng.sample("abcdefghijklmn", rng.randint(4, 12))) for _ in range(300)
    ]
    template = random_words(rng, 160)
    texts = [
        *map(" ".join, word_sets),
        *(f"{template} {random_words(rng, 25, 'tuvwxyz')}" for _ in range(9)),
    ]
    buckets = defaultdict(dict)
    for bucket, n, is_core in rows(
        prefix_buckets(documents(spark, texts[:300]), 1, meets_threshold)
    ):
        buckets[n][bucket] = is_core
    for (m, a), (n, b) in combinations(enumerate(word_sets), 2):
        if meets_threshold(len(a & b), len(a | b)):
            assert any(
                buckets[m][key] or buckets[n][key]
                for key in buckets[m].keys() & buckets[n]
            )
    assert prefix_buckets(documents(spark, texts[300:]), 4, meets_threshold).isEmpty()


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(6, 7, 2, bits=2), MultiIndex(9, 3, 0)]
)
def test_every_pair_within_the_radius_shares_its_first_probe(index):
    rng = np.random.default_rng(2)
    signatures = rng.integers(0, 1 << index.bits, (500, index.symbols), np.uint16)
    # Distribute mismatches across the chunks as evenly as possible, which is the worst case.
    chunk_ranks = (
        rng.random((500, index.chunks, index.chunk_size)).argsort().reshape(500, -1)
    )
    mismatches = (
        chunk_ranks + rng.random(chunk_ranks.shape)
    ).argsort().argsort() < index.radius
    buckets = index.buckets(signatures)
    same_bucket = buckets == index.buckets(signatures ^ mismatches)
    assert same_bucket.any(axis=1).all()
    assert (index.first_probe(mismatches) == same_bucket.argmax(axis=1)).all()
    assert (buckets % (1 << PROBE_BITS) == np.arange(index.probes)).all()


def test_signature_distances_match_independent_minhashes():
    rng = np.random.default_rng(3)
    index = MultiIndex()
    distances = []
    for union in rng.integers(0, 2**63, (3000, 50)).astype(np.uint64):
        a, b = (
            np.frombuffer(index.signature(subset), "<u2")
            for subset in (union[5:], union[:-5])
        )
        distances.append((a != b).sum())
    assert np.mean(distances) == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert np.var(distances) == pytest.approx(0.16 * index.symbols, rel=0.15)
    assert index.miss_chance(0.8) < 1e-6


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, ["a b", "A B", "a b", "", "", "c"], [5, -3, -3, 1, 2, None])
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(docs, "kept", "component_id")
    )
    assert rows(deduplicated) == [
        (*row, "theirs", "theirs") for row in [(-3, "a b"), (1, ""), (2, "")]
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_index():
    with pytest.raises(InvalidSetting, match="miss links"):
        SimilaritySettings(threshold=0.6)
    SimilaritySettings(threshold=0.6, index=MultiIndex(chunks=40, chunk_size=3))
