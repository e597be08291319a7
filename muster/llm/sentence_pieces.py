"""SentencePiece encoding by suffix-array matching, and decoding.

The ``sentencepiece`` library only reads the model and normalises the text. Each task segments the
distinct uncached words of a batch using ``muster.llm.piece_lattice``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from muster.llm.arrays import flat_bytes, sizes_to_offsets, iter_slice_bounds
from muster.llm.corpus import require, sanitize_text, with_struct_fields
from muster.llm.piece_lattice import MergePath, PieceMatcher, UnigramPath
from muster.llm.tasks import map_texts
from muster.llm.tokens import (
    ENCODING_BATCH_BYTES,
    Tokens,
    WordCache,
    to_ragged_ids,
    broadcast_tokenizer,
)

SPACE = "▁"
_LATTICE_BYTES = 1 << 17
# Protobuf constants from the model file format: two field numbers and two model type enum values.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_PATH_CLASS_BY_MODEL_TYPE = {1: UnigramPath, 2: MergePath}
_USER_SYMBOLS = 31
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add a ``piece_ids`` column by encoding the full ``text`` with the model at ``model_path``.

    No BOS or EOS id is added, and a null or empty text has no ids. Out-of-vocabulary characters
    fall back to byte pieces if available, otherwise to one unknown id per run. BPE and unigram
    models without user-defined symbols are supported. Score ties are broken by the leftmost merge
    for BPE and by the longest last piece for unigram. All rows are preserved, and an existing
    ``piece_ids`` column is overwritten.
    """
    broadcast_model = broadcast_tokenizer(docs.sparkSession, model_path)
    _load_model(broadcast_model.value)
    ids = map_texts(
        lambda texts: _load_model(broadcast_model.value).encode(texts),
        "array<int>",
        sanitize_text(),
        max_bytes=ENCODING_BATCH_BYTES,
    )
    return docs.withColumn("piece_ids", ids)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``piece_ids``.

    This equals the original text unless the model normalises it or it contains the space marker
    U+2581. A null or empty list decodes to an empty string. Control ids produce no output, null and
    out-of-range ids decode to the unknown token, and invalid UTF-8 bytes become U+FFFD. All rows
    are preserved, and an existing ``decoded`` column is overwritten.
    """
    broadcast_model = broadcast_tokenizer(df.sparkSession, model_path)
    ids = col("piece_ids")
    decoded = map_texts(
        lambda id_lists: _load_model(broadcast_model.value).decode(id_lists),
        "string",
        ids,
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one UDF to avoid extra transfers of the ids."""
    broadcast_model = broadcast_tokenizer(docs.sparkSession, model_path)
    field_names = ["piece_ids", "decoded"]

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _load_model(broadcast_model.value).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _load_model(broadcast_model.value).decode(ids)], field_names
        )

    return_type = "struct<piece_ids: array<int>, decoded: string>"
    result_col = map_texts(
        round_trip, return_type, sanitize_text(), max_bytes=ENCODING_BATCH_BYTES
    )
    return with_struct_fields(docs, result_col, *field_names)


@lru_cache(maxsize=2)
def _load_model(content: bytes) -> PieceModel:
    return PieceModel(content)


class PieceModel:
    """A loaded SentencePiece model that encodes and decodes Arrow arrays."""

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        trainer_spec = dict(_fields(dict(_fields(content)).get(_TRAINER_SPEC, b"")))
        model_type = trainer_spec.get(_MODEL_TYPE, 1)
        is_supported = (
            model_type in _PATH_CLASS_BY_MODEL_TYPE
            and _USER_SYMBOLS not in trainer_spec
        )
        require(
            is_supported,
            "the model must be BPE or unigram, without user-defined symbols",
        )

        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._path = _PATH_CLASS_BY_MODEL_TYPE[model_type](
            {piece: processor.get_score(i) for piece, i in self._ids.items()}
        )
        self._stays_in_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._ids
        )
        self._adds_space = processor.normalize("a").startswith(SPACE)
        self._cache = WordCache(self._segment)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        normalized = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = flat_bytes(normalized)
        ids, offsets = self._cache.encode(data, offsets, self._word_starts(data))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, offsets = flat_bytes(self._surfaces.take(ids))
        texts = []
        for start, stop in pairwise(
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))].tolist()
        ):
            if self._adds_space and start < stop:
                first_id = int(ids[np.searchsorted(offsets, start, "right") - 1])
                start += self._library.id_to_piece(first_id).startswith(SPACE)
            texts.append(_decode_utf8(data[start:stop].tobytes()))
        return pa.array(texts, pa.string())

    @cached_property
    def _matcher(self) -> PieceMatcher:
        return PieceMatcher(self._ids)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start of each run of space markers, or no offsets if pieces can span words."""
        first_byte, second_byte, third_byte = SPACE.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first_byte) & self._stays_in_words
        )
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == second_byte)
            & (data[marker_offsets + 2] == third_byte)
        ]
        return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]

    def _segment(self, words: list[str]) -> Tokens:
        paths = []
        for batch_start, batch_stop in iter_slice_bounds(
            pa.array(words, pa.string()), _LATTICE_BYTES, len(words)
        ):
            batch, offset = words[batch_start:batch_stop], 0
            backpointers = self._path.relax(
                self._matcher.edges(batch), sum(map(len, batch)) + len(batch)
            )
            for word in batch:
                paths.append(
                    self._trace(word, backpointers[offset : offset + len(word) + 1])
                )
                offset += len(word) + 1
        return to_ragged_ids(paths)

    def _trace(self, word: str, backpointers: list[str | None]) -> list[int]:
        """Backtrack from the end of a word and return its piece ids in order."""
        ids, end = [], len(word)
        while end:
            if piece := backpointers[end]:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
            end -= len(piece) if piece else 1
        return ids[::-1]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Used to read the model type."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
