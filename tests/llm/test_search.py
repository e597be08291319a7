"""Tests for BM25 search against brute-force scoring in plain Python. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from muster import InvalidSetting
from muster.llm.arrays import sizes_to_offsets
from muster.llm.search import Bm25, Segment, build_term_index, search
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force(texts, queries, k, bm25):
    docs = {n: terms for n, terms in enumerate(map(terms_of, texts)) if terms}
    doc_freq = Counter(term for terms in docs.values() for term in terms)
    n_docs = len(docs)
    total_terms = sum(terms.total() for terms in docs.values())

    def score_document(query, terms):
        length_norm = 100 - bm25.b + bm25.b * terms.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + bm25.k1 * length_norm))
            for term in query.elements()
            if term in terms
        )

    results = []
    for item_id, query in enumerate(map(terms_of, queries)):
        top_k = sorted((-score_document(query, terms), n) for n, terms in docs.items())[
            :k
        ]
        results += [
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def zipf_text(rng, n_words):
    return " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(n_words))


def items(spark, queries, ids=None):
    return documents(spark, queries, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "session, bm25, segment_bytes, block_terms",
    [("spark", Bm25(12, 25), 8 << 20, 50_000), ("strained", Bm25(0, 100), 3000, 60)],
)
def test_results_match_brute_force(request, session, bm25, segment_bytes, block_terms):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    texts = [zipf_text(rng, rng.choice([1, 5, 40, 200])) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[3], "W1_w2, É"] * 100,
        zipf_text(rng, 90_000) + " needle",
    ]
    rng.shuffle(texts)
    queries = [zipf_text(rng, rng.choice([1, 3, 30])) for _ in range(25)]
    queries += [
        *EDGE_CASE_TEXTS,
        "Needle",
        "absent",
        "w2 w2 w2 É",
        zipf_text(rng, 1500),
    ]
    index = build_term_index(
        with_conflicting_columns(documents(spark, texts), "term", "df"), segment_bytes
    )
    queries_df = with_conflicting_columns(
        items(spark, queries), "doc_id", "score", "rank"
    )
    assert rows(search(index, queries_df, 7, bm25, block_terms)) == brute_force(
        texts, queries, 7, bm25
    )


def test_prunes_masks_that_cannot_reach_top_k(monkeypatch):
    has_term = np.random.default_rng(2).random((12, 5000)) < 0.3
    offsets = sizes_to_offsets(has_term.sum(axis=1))
    docs = np.nonzero(has_term)[1]
    segment = Segment(np.arange(5000), offsets, docs, np.ones(len(docs), np.int64))
    evaluated = []
    original_scores = segment.scores
    weights = np.arange(1, 13) ** 2

    def spy_on_scores(docs, *args):
        evaluated.extend(docs)
        return original_scores(docs, *args)

    monkeypatch.setattr(segment, "scores", spy_on_scores)
    ids, _ = segment.best(np.arange(12), weights, 10)
    assert ids.tolist() == np.argsort(-weights @ has_term, kind="stable")[:10].tolist()
    assert len(evaluated) < 250


def test_duplicate_rows_count_once_and_index_round_trips_through_parquet(
    spark, tmp_path
):
    docs = documents(spark, ["a b", "a b", "a", "c", "b"], [0, 0, 0, 1, None])
    build_term_index(docs).write.parquet(f"{tmp_path}/index")
    results = search(
        spark.read.parquet(f"{tmp_path}/index"), items(spark, ["b"] * 3, [0, 0, None])
    )
    assert rows(results) == brute_force(["a b", "c"], ["b"], 20, Bm25())


@pytest.mark.parametrize(
    "texts, queries", [([], ["a"]), ([None, "?"], ["a"]), (["a"], [])]
)
def test_returns_no_results_without_terms(spark, texts, queries):
    results = search(build_term_index(documents(spark, texts)), items(spark, queries))
    assert (
        results.columns == ["item_id", "rank", "doc_id", "score"] and results.isEmpty()
    )


def test_rejects_length_normalization_above_100_percent():
    with pytest.raises(InvalidSetting):
        Bm25(b=101)
