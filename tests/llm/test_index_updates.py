"""Test index updates against brute-force scoring of the final corpus. All texts are synthetic."""

import random

from muster.llm.index_updates import remove_documents, upsert_documents
from muster.llm.search import Bm25, build_term_index, search
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_search import brute_force, items, zipf_text
from tests.support import rows


def test_updated_index_matches_brute_force_scores(strained):
    rng = random.Random(6)
    texts = [
        *(zipf_text(rng, rng.choice([1, 5, 60])) for _ in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    index = build_term_index(documents(strained, texts), segment_bytes=2000)

    # Delete entire segments, as well as documents whose IDs serve as segment IDs.
    deleted_ids = [*range(40, 120), *rng.sample(range(len(texts)), 40)]
    requested_ids = [*deleted_ids, *deleted_ids[:1] * 200, None, 10**12]
    deletes_df = with_conflicting_columns(
        documents(strained, [None] * len(requested_ids), requested_ids),
        "segment",
        "number",
    )
    upserts = {0: "needle w1", 41: "w2", 200: None, len(texts): zipf_text(rng, 50_000)}
    upserts_df = documents(strained, list(upserts.values()), list(upserts))
    updated_index = upsert_documents(remove_documents(index, deletes_df), upserts_df)

    final_corpus = dict(enumerate(texts)) | dict.fromkeys(deleted_ids) | upserts
    queries = [
        *(zipf_text(rng, rng.choice([1, 20])) for _ in range(12)),
        "needle",
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force(list(final_corpus.values()), queries, 9, Bm25())
    assert rows(search(updated_index, items(strained, queries), 9)) == expected


def test_remove_documents_handles_empty_partial_and_full_deletes(spark):
    docs = documents(spark, ["a b", "", None]).coalesce(1)
    index = build_term_index(docs)
    assert rows(remove_documents(index, docs.limit(0))) == rows(index)
    index_without_terms = remove_documents(index, docs.filter("doc_id = 0"))
    assert rows(index_without_terms) == rows(
        build_term_index(docs.filter("doc_id > 0"))
    )
    assert rows(
        remove_documents(index_without_terms, docs.filter("doc_id = 1")),
        "segment",
        "df",
    ) == [(2, 0)]
    assert remove_documents(remove_documents(index, docs), docs).isEmpty()
