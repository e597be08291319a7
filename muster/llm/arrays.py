"""Flat NumPy representations of text for vectorized batch processing.

A ragged array is a flat array and its ``offsets``: item ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for one slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048
# Constants from the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``max_bytes`` in ``column``."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column], max_bytes):
            yield batch[start:stop]


def iter_slice_bounds(
    values: pa.Array, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges within ``max_size``; an oversized text or list gets its own."""
    sizes = (
        values.value_lengths()
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield start, stop
        start = stop


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` without splitting a group. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a ragged byte array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per item."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    for shift, factor in _MIX_ROUNDS:
        values = values ^ (values >> shift)
        values *= factor
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading 8-byte blocks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        n_extra = (sizes[long_spans] - 1) >> 3
        span = np.repeat(long_spans, n_extra)
        offset = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        tail = (
            blocks[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
        )
        tail = mix64(mix64(tail) + offset.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(tail, sizes_to_offsets(n_extra)[:-1])
    return mix64(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO_64)


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive polynomial hash of each run of ``hashes``, in O(1) per run."""
    powers = np.cumprod(np.full(len(hashes) + 1, GOLDEN_RATIO_64))
    inv_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inv_powers[starts]
    )


def count_features(
    rows: np.ndarray, features: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (row, feature) pairs and their counts. Features fit in ``bits``."""
    dtype = np.uint32 if int(rows.max(initial=0)) >> (32 - bits) == 0 else np.uint64
    keys = rows.astype(dtype) << bits | features.astype(dtype, copy=False)
    keys.sort()
    starts = run_starts(keys)
    distinct = keys[starts].astype(np.int64)
    return (
        distinct >> bits,
        distinct & ((1 << bits) - 1),
        np.diff(starts, append=len(keys)),
    )


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NON_WHITESPACE = byte_class(byte for byte in range(256) if byte not in b" \t\n\v\f\r")


def is_in_class(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(class_table), bool)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges in ``data`` of the words in a batch of texts, as one ragged item per text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> WordSpans:
        """Tokenize each text into maximal runs of ``word_bytes``."""
        data, text_offsets = flat_bytes(texts)
        in_word = is_in_class(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words, with per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return hash_runs(
            self.hashes, concat_ranges(self.offsets[:-1], counts), width
        ), sizes_to_offsets(counts)

    def spelled(self, start: int, stop: int) -> bytes:
        """Return the source bytes from word ``start`` up to, but excluding, word ``stop``."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()
