"""Tests for sequence packing against the tokenizer library and naive best-fit decreasing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster import InvalidSetting
from muster.llm.arrays import flat_bytes
from muster.llm.jobs import BYTE_BPE
from muster.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    place_pieces,
    plan_best_fit,
)
from muster.llm.tokens import (
    WordCache,
    load_encoder,
    to_ragged_ids,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_encoder,
    random_words,
    random_fragment_texts,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_best_fit_decreasing(histogram):
    loads, ranks = Counter(), Counter()
    for slots in plan_best_fit(histogram, 24):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.pieces
        for sequence, slot in (
            divmod(piece, slots.per_sequence) for piece in range(slots.pieces)
        ):
            assert (
                loads[slots.first_sequence + sequence]
                == slots.first_offset + slot * slots.length
            )
            loads[slots.first_sequence + sequence] += slots.length
    assert sorted(loads.values()) == best_fit_loads(Counter(histogram).elements(), 24)
    assert sorted(loads) == list(range(len(loads)))


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    assert len(plan_best_fit(histogram, 1024)) < 20_000


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    with open(resolve_tokenizer_path(name), "rb") as file:
        encoder = load_encoder(file.read())
    texts = [*EDGE_CASE_TEXTS[1:], *random_fragment_texts(3000)]
    encode = reference_encoder(name)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        *map(encode, texts)
    ]


def test_word_cache_encodes_correctly_when_full():
    cache = WordCache(
        lambda words: to_ragged_ids([word.encode() for word in words]), size=6
    )
    rng = random.Random(1)
    for _ in range(30):
        data, offsets = flat_bytes(pa.array([random_words(rng, 3, "ab")]))
        ids, _ = cache.encode(data, offsets, np.flatnonzero(data == ord("a")))
        assert ids.tolist() == data.tolist()


def test_packed_sequences_preserve_all_document_tokens(either):
    rng = random.Random(2)
    capacity = 16
    encode = reference_encoder(BYTE_BPE)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        random_words(rng, 3000),
        *["a tie"] * 40,
    ]
    docs = documents(
        either, [*texts, "a tie", "no id"], [*range(len(texts)), len(texts) - 1, None]
    )
    docs = with_conflicting_columns(docs, "length", "piece", "row", "sequence_id")
    packed = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE), capacity, end_id=2)

    pieces = sorted(packed.collect())
    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "token_ids"))
    for doc_id, text in enumerate(texts):
        doc_pieces, ids = [piece for piece in pieces if piece.doc_id == doc_id], [
            *encode(text),
            2,
        ]
        assert (
            b"".join(piece.token_ids for piece in doc_pieces)
            == np.array(ids, "<u4").tobytes()
        )
        assert [piece.piece for piece in doc_pieces] == list(
            range(-(-len(ids) // capacity))
        )
        assert [piece.start for piece in doc_pieces[1:]] == list(
            range(doc_pieces[0].length, len(ids), capacity)
        )
    for piece in pieces:
        packed_bytes = sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert packed_bytes == piece.token_ids
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == best_fit_loads([piece.length for piece in pieces], capacity)


def test_two_byte_ids_are_encoded_and_overflow_is_rejected(spark):
    docs = documents(spark, ["<|endoftext|>"])
    path = resolve_tokenizer_path(BYTE_BPE)
    assert rows(split_into_pieces(docs, path, 8, 2, id_bytes=2)) == [
        (0, 0, 0, 2, b"\x50\xc4\x02\x00")
    ]
    with pytest.raises(Exception, match="do not fit"):
        split_into_pieces(docs, path, 8, 70_000, id_bytes=2).collect()


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_BPE), 8, 2
        ).collect()
        == []
    )


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(InvalidSetting, match="1 to 8"):
        place_pieces(
            make_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]), 8
        )
