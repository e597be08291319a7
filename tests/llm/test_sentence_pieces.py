"""Tests for the suffix-array encoder against the SentencePiece library. All texts are synthetic."""

import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from muster import InvalidSetting
from muster.llm.jobs import PIECE_MODEL
from muster.llm.piece_lattice import PieceMatcher, build_suffix_array
from muster.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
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

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def content():
    with open(resolve_tokenizer_path(PIECE_MODEL), "rb") as file:
        return file.read()


def build_model_file(scores, model_type):
    """Serialize a model whose vocabulary is `<unk>` followed by the given pieces."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    vocab_bytes = b"".join(encode_field(1, piece) for piece in pieces)
    return (
        vocab_bytes
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_array_is_sorted(codes):
    order = build_suffix_array(np.array(codes), len(codes))
    assert order.tolist() == sorted(range(len(codes)), key=lambda start: codes[start:])


def test_every_occurrence_becomes_an_edge():
    edges = PieceMatcher(["a", "b", "ab", "aba", "ba"]).edges(["aba", "bxa"])
    assert [*edges] == [
        *[(1, "a"), (2, "ab"), (2, "b"), (3, "aba"), (3, "ba"), (3, "a")],
        *[(5, "b"), (7, "a")],
    ]


def test_ids_match_sentencepiece(content):
    runs = [char * length + "x" for char in " -a=" for length in range(1, 40)]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_fragment_texts(3000),
        *runs,
        random_words(random.Random(1), 5000),
    ]
    expected = [*map(reference_encoder(PIECE_MODEL), texts)]
    assert PieceModel(content).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(4))
def test_ids_match_sentencepiece_for_random_vocabularies(kind, seed):
    rng = random.Random(seed)
    pieces = [
        *"▁abc",
        *("".join(rng.choices("▁abc", k=rng.randint(2, 4))) for _ in range(60)),
    ]
    model = build_model_file({piece: -rng.uniform(1, 9) for piece in pieces}, kind)
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(30))) for _ in range(300)]
    for text, ids in zip(texts, PieceModel(model).encode(pa.array(texts)).to_pylist()):
        # A unigram model gives the same score to any ordering of the same pieces.
        normalize = sorted if kind == UNIGRAM else list
        assert normalize(ids) == normalize(reference.encode(text))


def test_path_ties_are_broken_by_longest_last_piece():
    model = build_model_file(
        {"▁": -1.0, "a": -1.0, "b": -1.0, "aa": -2.0, "ab": -2.0}, UNIGRAM
    )
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["aaa", *("".join(letters) for letters in product("ab", repeat=7))]
    actual = PieceModel(model).encode(pa.array(texts)).to_pylist()
    assert actual == reference.encode(texts)
    assert reference.id_to_piece(actual[0])[-2:] == ["a", "aa"]


def test_rejects_unsupported_model_type():
    with pytest.raises(InvalidSetting):
        PieceModel(build_model_file({"▁a": -1.0}, WORD))


def test_decoding_arbitrary_ids_matches_sentencepiece(content):
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_proto=content)
    id_lists = [
        rng.choices([0, 35, 68, 131, 230, 259, 264, 28705], k=5) for _ in range(500)
    ]
    id_lists += [[1, 264, 2], []]
    model = PieceModel(content)
    assert model.decode(pa.array(id_lists)).to_pylist() == [
        *map(reference.decode, id_lists)
    ]
    assert model.decode(pa.array([None, [None], [10**6]])).to_pylist() == [
        "",
        " ⁇ ",
        " ⁇ ",
    ]


def test_encode_decode_round_trips_every_row(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        random_words(random.Random(4), 30_000),
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "piece_ids", "decoded"
    )
    path = resolve_tokenizer_path(PIECE_MODEL)
    encode = reference_encoder(PIECE_MODEL)
    actual = rows(
        decode_pieces(encode_pieces(docs, path), path), "decoded", "piece_ids"
    )
    assert actual == sorted((text or "", encode(text)) for text in texts)
    assert rows(encode_and_decode(docs, path), "decoded", "piece_ids") == actual
    assert encode_and_decode(documents(spark, []), path).collect() == []
