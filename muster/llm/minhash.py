"""Shingle sets, b-bit MinHash signatures and bucket keys for multi-index Hamming search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from muster.llm import arrays
from muster.llm.corpus import require

PROBE_BITS = 12
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes, lowercasing ASCII only.

    A text with fewer than ``shingle_words`` words has one shingle; a text with no words has none.
    """
    for start, stop in arrays.iter_slice_bounds(texts):
        words = arrays.WordSpans.of(pc.ascii_lower(texts[start:stop]))
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingle_starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = arrays.hash_runs(
            words.hashes, shingle_starts, np.repeat(widths, counts)
        )
        for text_shingles in np.split(shingles, arrays.sizes_to_offsets(counts)[1:-1]):
            text_shingles.sort()
            yield text_shingles[arrays.run_starts(text_shingles)]


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing over b-bit MinHash signatures.

    A signature has ``chunks * chunk_size`` symbols, each holding ``bits`` bits of one MinHash.
    If two signatures differ in at most ``radius`` symbols, then by the pigeonhole principle some
    chunk has at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, 2012). A *probe* is
    a chunk with one combination of ``chunk_errors`` symbols masked out. Every pair within the
    radius therefore matches on at least one probe and can be found with an equi-join.
    """

    chunks: int = 24
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        require(0 < self.bits <= 16, "bits must be from 1 to 16")
        require(
            0 <= self.chunk_errors < self.chunk_size <= 16,
            "chunks are too short or too long",
        )
        require(
            0 < self.probes <= 1 << PROBE_BITS,
            f"there must be 1 to {1 << PROBE_BITS} probes",
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> int:
        return self.chunks * math.comb(self.chunk_size, self.chunk_errors)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(self.symbols, count)
            * p_mismatch**count
            * (1 - p_mismatch) ** (self.symbols - count)
            for count in range(self.radius + 1, self.symbols + 1)
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the b-bit MinHash signature of a shingle set."""
        min_hashes = np.full(self.symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
            min_hashes = np.minimum(
                min_hashes, np.outer(self._permutations, batch).min(axis=1)
            )
        return (
            (min_hashes * arrays.GOLDEN_RATIO_64 >> (64 - self.bits))
            .astype("<u2")
            .tobytes()
        )

    def unpack(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Deserialize signatures into a matrix with one row per signature."""
        return arrays.flat_bytes(signatures)[0].view("<u2").reshape(-1, self.symbols)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and probe; the low ``PROBE_BITS`` hold the probe id."""
        position_salts = np.arange(1, self.symbols + 1, dtype=np.uint64) << 16
        symbol_hashes = arrays.mix64(signatures + position_salts).reshape(
            -1, self.chunks, self.chunk_size
        )
        keys = (symbol_hashes @ self._kept.T).reshape(-1, self.probes) << PROBE_BITS
        return keys.view(np.int64) | np.arange(self.probes)

    def first_probe(self, mismatches: np.ndarray) -> np.ndarray:
        """Return the first matching probe of each pair within the radius, given its mismatches."""
        patterns = mismatches.reshape(-1, self.chunks, self.chunk_size) @ self._flags
        mask_idx = self._first_choice[patterns]
        chunk_idx = (mask_idx >= 0).argmax(axis=1)
        return (
            chunk_idx * len(self._kept) + mask_idx[np.arange(len(chunk_idx)), chunk_idx]
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, which suffice as permutations because the hashes are already random."""
        seeds = np.arange(1, self.symbols + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        return arrays.mix64(seeds).astype(np.uint32) | 1

    @cached_property
    def _kept(self) -> np.ndarray:
        """Masks of the symbols to compare, one per combination of error positions in a chunk."""
        positions = range(self.chunk_size)
        error_combinations = combinations(positions, self.chunk_errors)
        return np.array(
            [[pos not in errors for pos in positions] for errors in error_combinations],
            "u8",
        )

    @cached_property
    def _flags(self) -> np.ndarray:
        return 1 << np.arange(self.chunk_size, dtype=np.uint16)

    @cached_property
    def _first_choice(self) -> np.ndarray:
        """Lookup table from a chunk's mismatch pattern to the first mask that ignores it, or -1."""
        patterns = np.arange(1 << self.chunk_size, dtype=np.uint64)
        is_match = patterns[:, None] & self._kept @ self._flags == 0
        return np.where(is_match.any(axis=1), is_match.argmax(axis=1), -1).astype(
            np.int16
        )
