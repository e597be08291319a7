"""Pretrained tokenizers for Spark tasks, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from muster.llm.arrays import (
    byte_class,
    flat_bytes,
    is_in_class,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from muster.llm.corpus import require

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Every word cache lookup has a fixed overhead, so texts are encoded in large batches.
ENCODING_BATCH_BYTES = 3 << 20
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 2000
# Words with at least this many tokens are evicted first when the cache is full.
_LONG_WORD_THRESHOLD = 16

# Token ids as a ragged array.
Tokens = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    require(
        bool(directory), f"give the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
    )
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few MB) from the driver to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def load_encoder(content: bytes) -> JsonEncoder | ModelEncoder:
    """Load an encoder from ``tokenizers`` JSON or a SentencePiece model, cached across tasks."""
    return JsonEncoder(content) if content.startswith(b"{") else ModelEncoder(content)


def to_ragged_ids(id_lists: Sequence[Sequence[int]]) -> Tokens:
    """Convert lists of token ids to a ragged array."""
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
        [*map(len, id_lists)]
    )


class WordCache:
    """Encodes texts word by word, passing only cache misses to the encoder."""

    def __init__(
        self, encode_words: Callable[[list[str]], Tokens], size: int = _WORD_CACHE_SIZE
    ):
        self._encode_words = encode_words
        self._size = size
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = to_ragged_ids([])
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, split_points: np.ndarray
    ) -> Tokens:
        """Return each text's token ids. No token may span, or depend on bytes across, a split point."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)

        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids, new_offsets = self._encode_words(
            dict_array.dictionary[num_cached:].to_pylist()
        )
        indices = dict_array.indices[num_cached:].to_numpy()
        use_counts = np.bincount(indices, minlength=len(dict_array.dictionary))
        use_counts[:num_cached] += self._uses
        self._words, self._uses = dict_array.dictionary, use_counts
        self._offsets = np.concatenate(
            (self._offsets, new_offsets[1:] + len(self._ids))
        )
        self._ids = np.concatenate((self._ids, new_ids))

        ids, word_offsets = self._look_up(indices)
        if (
            len(self._words) > self._size
            or len(self._ids) > self._size * _LONG_WORD_THRESHOLD
        ):
            self._keep_most_used()
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, indices: np.ndarray) -> Tokens:
        sizes = np.diff(self._offsets)[indices]
        return self._ids[
            concat_ranges(self._offsets[indices], sizes)
        ], sizes_to_offsets(sizes)

    def _keep_most_used(self) -> None:
        short_indices = np.flatnonzero(np.diff(self._offsets) < _LONG_WORD_THRESHOLD)
        retained = short_indices[
            np.argsort(-self._uses[short_indices])[: self._size * 3 // 4]
        ]
        self._ids, self._offsets = self._look_up(retained)
        self._words, self._uses = self._words.take(retained), self._uses[retained]


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file, without added special tokens, truncation or padding."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        added_tokens = [token["content"] for token in config.get("added_tokens", [])]
        self._longest_added = max(map(len, added_tokens), default=0)
        self._cutter = (
            _ByteLevelSplitter(added_tokens) if _is_plain_byte_level(config) else None
        )
        self._cache = WordCache(self._encode_apart)

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the token ids that the library produces for each full text."""
        if self._cutter is None:
            return self._encode_apart(texts.to_pylist())
        data, offsets = flat_bytes(texts)
        return self._cache.encode(data, offsets, self._cutter.cuts(data))

    def restarts(self, chunk: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the chunk's token count and the character and token offsets of its restart points.

        The encoder resets its state at each pre-token. Restart points that could be an artefact of
        splitting a word or a special token at either end of the chunk are excluded.
        """
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        token_offsets = run_starts(np.array(encoding.word_ids))
        positions = np.array([start for start, _ in encoding.offsets], np.int64)[
            token_offsets
        ]
        margin = self._longest_added
        interior = np.flatnonzero(
            (positions >= margin) & (positions <= len(chunk) - margin)
        )[1:-2]
        return len(encoding), positions[interior], token_offsets[interior]

    def _encode_apart(self, texts: list[str]) -> Tokens:
        ids = [np.empty(0, np.uint32)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))


class ModelEncoder:
    """Encoder for a SentencePiece model, without BOS and EOS tokens."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        self._stays_in_words = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the token ids that the library produces for each full text."""
        return to_ragged_ids(self._model.encode(texts.to_pylist(), num_threads=1))

    def restarts(self, chunk: str) -> tuple[int, np.ndarray, np.ndarray]:
        """See ``JsonEncoder.restarts``. This encoder resets its state at the space after a word."""
        encoding = self._model.encode_as_offset_mapping(chunk)
        piece_pairs = pairwise(encoding["pieces"]) if self._stays_in_words else ()
        token_offsets = (
            1
            + np.flatnonzero([a[-1] != "▁" and b[0] == "▁" for a, b in piece_pairs])[
                1:-1
            ]
        )
        positions = np.array([start for start, _ in encoding["offsets"]], np.int64)[
            token_offsets
        ]
        return len(encoding["ids"]), positions, token_offsets


class _ByteLevelSplitter:
    """Finds positions that are always pre-token boundaries under the byte-level split pattern.

    A boundary occurs where whitespace follows non-whitespace, and where ASCII punctuation follows
    an ASCII letter or digit. The pattern has no lookbehind, so both sides encode independently.
    """

    _SPACES = b" \t\n\r"
    _MARKS = bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())

    def __init__(self, added_tokens: Sequence[str]):
        self._openers = byte_class(self._SPACES + self._MARKS)
        self._parts = np.zeros((256, 256), bool)
        self._parts[33:, list(self._SPACES)] = True
        alphanumeric = [byte for byte in range(128) if chr(byte).isalnum()]
        self._parts[np.ix_(alphanumeric, list(self._MARKS))] = True
        for pair in chain.from_iterable(
            pairwise(token.encode()) for token in added_tokens
        ):
            self._parts[pair] = False
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(128, 0x3001))):
            self._ends_wide_space[tuple(space.encode()[-2:])] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(is_in_class(data[1:], self._openers)) + 1
        prev_bytes = data[positions - 1]
        is_boundary = (
            self._parts[prev_bytes, data[positions]]
            & ~self._ends_wide_space[data[positions - 2], prev_bytes]
        )
        return positions[is_boundary]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    flags = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token.get(flag)
            for token in config.get("added_tokens", [])
            for flag in flags
        )
    )
