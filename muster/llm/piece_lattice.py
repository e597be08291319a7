"""Build the lattice of all vocabulary pieces in a batch of words and find the best path through it.

The words are concatenated and indexed by a suffix array. Two binary searches per piece give the
range of suffixes that begin with it. These occurrences are the lattice's edges, which are sorted by
position and relaxed from left to right.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from muster.llm.arrays import concat_ranges

# Lattice edges as (end position, piece) pairs.
Edges = Iterable[tuple[int, str]]
_PAIR_CACHE_SIZE = 1 << 18
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def build_suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions sorted by at least their first ``depth`` codes (prefix doubling)."""
    ranks, prefix_length = codes.astype(np.int64), 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:] + 1
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


class PieceMatcher:
    """Finds every occurrence of every vocabulary piece."""

    def __init__(self, pieces: Iterable[str]):
        self._pieces = np.array(sorted(pieces), object)
        self._sizes = np.array([len(piece) for piece in self._pieces])
        self._depth = int(self._sizes.max())
        alphabet = sorted(set().union(*self._pieces))
        # Code 0 is reserved for word separators and out-of-vocabulary characters.
        self._codes = np.zeros(0x110000, np.uint32)
        self._codes[[ord(char) for char in alphabet]] = np.arange(1, len(alphabet) + 1)
        lower_bounds = np.zeros((len(self._pieces), self._depth), np.uint32)
        lower_bounds[np.arange(self._depth) < self._sizes[:, None]] = self._encode(
            "".join(self._pieces)
        )
        self._lowest = self._as_keys(lower_bounds)
        self._highest = self._as_keys(
            np.where(lower_bounds > 0, lower_bounds, len(alphabet) + 1)
        )

    def edges(self, words: Sequence[str]) -> Edges:
        """Return the matches in ``" ".join(words)``, sorted by end position, then longest first."""
        codes = self._encode(" ".join(words) + " ")
        codes[np.cumsum([len(word) + 1 for word in words]) - 1] = 0
        suffixes = build_suffix_array(codes, self._depth)
        prefixes = sliding_window_view(np.pad(codes, (0, self._depth)), self._depth)
        keys = self._as_keys(prefixes[suffixes])
        range_starts = np.searchsorted(keys, self._lowest, "left")
        counts = np.searchsorted(keys, self._highest, "right") - range_starts

        piece_indices = np.repeat(np.arange(len(counts)), counts)
        starts = suffixes[concat_ranges(range_starts, counts)]
        ends = starts + self._sizes[piece_indices]
        order = np.argsort(ends << 32 | starts)
        return zip(ends[order].tolist(), self._pieces[piece_indices[order]].tolist())

    def _encode(self, text: str) -> np.ndarray:
        return self._codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def _as_keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, np.uint32).view(f"U{self._depth}").ravel()


class UnigramPath:
    """Viterbi search for unigram models: finds the path with the highest total score."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def relax(self, edges: Edges, size: int) -> list[str | None]:
        """Return the last piece of the best path to each position; None after an unknown character."""
        last_pieces = [None] * (size + 1)
        best_scores = [0.0] * (size + 1)
        position = 0
        for end, piece in edges:
            while position < end:
                best_scores[position + 1] = best_scores[position] + self._unknown
                position += 1
            score = best_scores[end - len(piece)] + self._scores[piece]
            if score > best_scores[end]:
                last_pieces[end], best_scores[end] = piece, score
        return last_pieces


class MergePath:
    """Path search for BPE models, whose scores are merge priorities and cannot be summed.

    A path is the BPE encoding if and only if every adjacent pair of pieces on it encodes to itself
    in isolation (van Antwerpen and Neubeck, 2024). So exactly one edge into each position is valid,
    and the preceding piece determines which.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = lru_cache(None)(self._merge_alone)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def relax(self, edges: Edges, size: int) -> list[str | None]:
        """Return the last piece of the path to each position; None after an unknown character."""
        last_pieces = [None] * (size + 1)
        is_valid_pair = self._may_follow
        for end, piece in edges:
            if last_pieces[end] is None:
                # A single character sorts last and is the fallback if no longer piece was valid.
                if len(piece) == 1 or is_valid_pair(
                    last_pieces[end - len(piece)], piece
                ):
                    last_pieces[end] = piece
        return last_pieces

    def _merge_alone(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on ``piece`` and return (first symbol, last symbol, next merge score) per step."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Return whether BPE can form ``right`` without merging across its boundary with ``left``."""
        right_steps = self._history(right)
        if right_steps[-1][0] != right or left is None:
            return right_steps[-1][0] == right
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            # Ties go to the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
