"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 32-byte window is ranked by its entropy: the rarer that entropy is in the corpus, the better
the window identifies its text. A window is selected as a feature if it is the rarest in enough
sliding neighbourhoods. The fingerprint is a chain of small Bloom filters holding those features.
Selection depends only on nearby bytes, so shared passages set the same bits at any offset.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm import arrays
from muster.llm.corpus import require, sanitize_text
from muster.llm.tasks import map_batches, map_texts

WINDOW_BYTES = 32
ENTROPY_LEVELS = 1001
# Runs of one or two distinct characters are rare but uninformative, so they rank last.
_LOW_ENTROPY_LEVELS = 200
_MIN_POPULARITY = 8
_ADDRESS_BITS = 11
_FILTER_BITS = 1 << _ADDRESS_BITS
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160
# Overlaps within this many standard deviations of the expected random overlap count as zero.
_NOISE_THRESHOLD = 4.5
_FILTER_PAIRS_PER_BATCH = 1 << 14
_SLICE_BYTES = 1 << 17

# count * log2(count) in fixed point, so the rolling sum does not accumulate rounding error.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024).astype(
    np.int32
)


def compute_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by their window count across the corpus, rarest first.

    Ties (e.g. for an empty table) go to the higher entropy. Fingerprints are only comparable if
    they were computed with the same ranking, so store it alongside them.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in arrays.iter_text_slices(batches, _SLICE_BYTES):
            levels = compute_entropy_levels(*arrays.flat_bytes(batch["text"]))
            totals += np.bincount(levels, minlength=len(totals))
        yield [np.arange(ENTROPY_LEVELS), totals[:-1]]

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        "level int, windows long",
        count_levels,
    )
    window_counts = dict(
        partial_counts.groupBy("level").agg(F.sum("windows")).collect()
    )
    order = sorted(
        range(ENTROPY_LEVELS),
        key=lambda e: (e < _LOW_ENTROPY_LEVELS, window_counts.get(e, 0), -e),
    )
    return np.argsort(order)


def fingerprint(text: Column | str, rarity: np.ndarray) -> Column:
    """Return the Base64 fingerprint of the full text, using 256 bytes per roughly 4 kB of input.

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint, and
    a text shorter than one window is a single feature. Rarity ties go to the earliest window.
    """
    require(len(rarity) == ENTROPY_LEVELS, f"rarity must rank {ENTROPY_LEVELS} levels")
    # Positions without a full window rank last.
    ranks = np.append(rarity, ENTROPY_LEVELS).astype(np.int64) << 32
    return map_texts(
        lambda texts: _compute_digests(texts, ranks),
        "string",
        sanitize_text(text),
        max_bytes=_SLICE_BYTES,
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of set bits two fingerprints share, corrected for chance (0 to 1).

    The score is symmetric and is 1 for identical fingerprints. A null fingerprint is treated as
    empty. An empty fingerprint scores 1 against another empty one and 0 against any other.
    """

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _compute_similarity, left_digests.to_pylist(), right_digests.to_pylist()
            ),
            pa.float64(),
        )

    return map_texts(compare, "double", sanitize_text(first), sanitize_text(second))


def compute_entropy_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy level (0 to 1000) of the window starting at each byte.

    Windows that extend past the end of their text get the sentinel ``ENTROPY_LEVELS``.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_equal
        matches_after[:-lag] += is_equal
    term_increments = np.diff(_ENTROPY_TERMS)
    deltas = term_increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= term_increments.take(matches_after[:-WINDOW_BYTES])
    term_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]

    levels = np.empty(len(data), np.int32)
    levels[: len(term_sums)] = (
        (_ENTROPY_TERMS[-1] - term_sums) * (ENTROPY_LEVELS - 1) // _ENTROPY_TERMS[-1]
    )
    tail_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    levels[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        ENTROPY_LEVELS
    )
    return levels


def _features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the sorted start offsets of the selected features."""
    levels = compute_entropy_levels(data, offsets)
    # The sentinel positions at the end of each text stop a neighbourhood from spanning two texts.
    rank_keys = np.pad(
        ranks.take(levels), (WINDOW_BYTES - 1, 0), constant_values=ranks[-1]
    )
    rank_keys[WINDOW_BYTES - 1 :] |= np.arange(len(data))
    min_keys = arrays.sliding_minimum(rank_keys, WINDOW_BYTES)
    starts = arrays.run_starts(min_keys)
    selected_keys = min_keys[
        starts[np.diff(starts, append=len(min_keys)) >= _MIN_POPULARITY]
    ]
    sizes = np.diff(offsets)
    short_text_starts = offsets[:-1][(sizes > 0) & (sizes < WINDOW_BYTES)]
    return np.sort(
        np.concatenate(
            (selected_keys[selected_keys < ranks[-1]] & 0xFFFFFFFF, short_text_starts)
        )
    )


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets = arrays.flat_bytes(texts)
    starts = _features(data, offsets, ranks)
    feature_offsets = np.searchsorted(starts, offsets)
    text_idx = arrays.owners(feature_offsets)
    hashes = arrays.hash_spans(
        data, starts, np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)
    )

    filter_offsets = arrays.sizes_to_offsets(
        -(-np.diff(feature_offsets) // _FEATURES_PER_FILTER)
    )
    filter_idx = (
        filter_offsets[text_idx]
        + (np.arange(len(starts)) - feature_offsets[text_idx]) // _FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for hash_idx in range(_BITS_PER_FEATURE):
        bits[filter_idx, (hashes >> hash_idx * _ADDRESS_BITS) % _FILTER_BITS] = True
    filters = np.packbits(bits, axis=1)
    digests = [
        base64.b64encode(filters[start:stop].tobytes())
        for start, stop in pairwise(filter_offsets)
    ]
    return pa.array(digests, pa.string())


def _compute_similarity(first: str, second: str) -> float:
    """Score two digests by pairing each Bloom filter with its best match in the other digest."""
    if first == second or not first or not second:
        return float(first == second)
    left, right = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, _FILTER_BITS // 64
        )
        for digest in sorted((first, second))
    )
    left_popcounts, right_popcounts = (
        np.bitwise_count(filters).sum(1, float) for filters in (left, right)
    )
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    batch_size = max(_FILTER_PAIRS_PER_BATCH // len(right), 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlap = np.bitwise_count(left[batch, None] & right).sum(2, float)
        p = left_popcounts[batch, None] / _FILTER_BITS
        q = right_popcounts / _FILTER_BITS
        expected = _FILTER_BITS * p * q
        is_significant = overlap - expected > 2 + _NOISE_THRESHOLD * np.sqrt(
            expected * (1 - p) * (1 - q)
        )
        shared_bits = is_significant * (overlap - expected) / (1 - np.maximum(p, q))
        left_best[batch], right_best = shared_bits.max(axis=1), np.maximum(
            right_best, shared_bits.max(axis=0)
        )
    return min(
        abs(left_best.sum() + right_best.sum())
        / (left_popcounts.sum() + right_popcounts.sum()),
        1.0,
    )
