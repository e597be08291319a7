"""Tests for chunked token counts against whole-text library counts. All texts are synthetic."""

import random

import pytest

from muster import InvalidSetting
from muster.llm.jobs import BYTE_BPE, PIECE_MODEL
from muster.llm.token_counts import count_tokens
from muster.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_encoder,
    random_words,
    random_fragment_texts,
    with_conflicting_columns,
)
from tests.support import rows

# Repetitive runs too long for a small chunk overlap to span.
LONG_RUN_TEXTS = [
    "x" * 900,
    "a b " + " " * 500 + "c",
    "<|endoftext|>" * 60,
    "12" * 400,
    "梦" * 300,
]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", PIECE_MODEL])
def test_counts_are_independent_of_chunk_boundaries(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_RUN_TEXTS,
        *random_fragment_texts(300, 400),
        random_words(random.Random(1), 20_000),
    ]
    counts = count_tokens(
        documents(spark, texts), resolve_tokenizer_path(name), 97, overlap_chars=60
    )
    encode = reference_encoder(name)
    sizes = [(len((text or "").encode()), len(encode(text))) for text in texts]
    assert rows(counts) == [(doc_id, *size) for doc_id, size in enumerate(sizes)]


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(spark, [" a" * 200, " a" * 200, "no id"], [7, 7, None])
    docs = with_conflicting_columns(docs, "n_tokens", "n_bytes", "start")
    assert rows(count_tokens(docs, resolve_tokenizer_path(BYTE_BPE), 100, 60)) == [
        (7, 400, 200)
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(BYTE_BPE)).collect()
        == []
    )


def test_rejects_overlap_larger_than_chunk(spark):
    with pytest.raises(InvalidSetting):
        count_tokens(documents(spark, []), resolve_tokenizer_path(BYTE_BPE), 10, 11)
