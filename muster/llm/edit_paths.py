"""Find minimum-cost edits that make turns alternate, breaking ties by prefix doubling.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. A four-state automaton validates this. A *node* is a state before a turn, and an *edge* is
an edit: Delete, Insert, Keep or Rerole. The edit codes along a path form its *audit string*.

1. A backward dynamic programming pass computes each node's minimum cost to the end, which
   identifies the *optimal* edges.
2. Each optimal edge is ranked by the first 1, 2, 4, ... characters of the lexicographically
   smallest audit string that starts with it. Each rank combines two ranks of half the length,
   found through a jump pointer that doubles in each round (Manber and Myers, 1993).
3. The ranks select each node's edge and order complete paths. The jump pointers then reconstruct
   a path, doubling its known prefix at each step.

Many turn sequences are solved together as one vectorized batch in flat arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from muster.llm import arrays
from muster.llm.corpus import require

# States are named after the previous turn's role, so a role's code is also the state it leads to.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
OTHER_ROLE = START
DELETE, INSERT, KEEP, REROLE = range(4)
EDIT_CODES = np.frombuffer(b"DIKR", np.uint8)
INFINITE_COST = 1 << 50
# The next role expected in each state, and whether a turn with a given role can be kept there.
EXPECTED_NEXT_ROLE = np.array([USER, USER, ASSISTANT, USER])
_CAN_KEEP = np.arange(len(STATES))[:, None] == EXPECTED_NEXT_ROLE
_CAN_KEEP[SYSTEM, START] = True
# Number of insertions needed to complete a conversation from each state.
CLOSING_INSERTIONS = np.array([0, 2, 1, 0])


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a ``truncated`` turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        require(
            all(0 <= cost <= 1000 for cost in vars(self).values()),
            "costs go from 0 to 1000",
        )
        require(self.insert > 0, "an insertion must cost something")


class EditPaths:
    """Lexicographically smallest minimum-cost paths from each node to the end of its sequence.

    Args:
        roles: The role of each turn, split into non-empty sequences by ``offsets``.
        penalties: The extra cost of retaining each turn, which may be ``INFINITE_COST``.
        offsets: The ragged array offsets of the sequences.
        end_costs: The terminal cost right after the last turn, per sequence and state.
        costs: The cost of each edit.
    """

    def __init__(
        self,
        roles: np.ndarray,
        penalties: np.ndarray,
        offsets: np.ndarray,
        end_costs: np.ndarray,
        costs: EditCosts,
    ):
        # Each sequence has one row of nodes per turn, plus a terminal row.
        seq_ids = np.arange(len(offsets) - 1)
        self._first_rows = offsets[:-1] + seq_ids
        last_rows = offsets[1:] + seq_ids
        rows = np.arange(len(roles)) + arrays.owners(offsets)
        weights, targets = _build_edges(roles, penalties, rows, costs)

        cost_to_go = np.full((len(roles) + len(seq_ids), len(STATES)), INFINITE_COST)
        cost_to_go[last_rows] = end_costs
        node_costs = cost_to_go.reshape(-1)
        sizes = np.diff(offsets)
        for steps_from_end in range(1, sizes.max() + 1):
            seq_ids = seq_ids[sizes[seq_ids] >= steps_from_end]
            turns = offsets[seq_ids + 1] - steps_from_end
            weight, target = weights[turns], targets[turns]
            # Insertions stay within a row of nodes and a third would cycle, so three passes suffice.
            for _ in range(3):
                cost_to_go[rows[turns]] = np.minimum(
                    (weight + node_costs[target]).min(axis=2), INFINITE_COST
                )
        self.costs = cost_to_go[self._first_rows]

        path_costs = weights + node_costs[targets]
        is_optimal = (path_costs == cost_to_go[rows][:, :, None]) & (
            path_costs < INFINITE_COST
        )
        self._turns, states, self._edits = np.nonzero(is_optimal)
        self._rank(
            rows[self._turns] * len(STATES) + states,
            targets[is_optimal],
            node_costs.size,
        )

    def ranks(self) -> np.ndarray:
        """Return the smallest audit string's lexicographic rank per sequence and start state."""
        return self._ranks[self._chosen.reshape(-1, len(STATES))[self._first_rows]]

    def follow(
        self, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Reconstruct each sequence's path from its start state in ``states``.

        Returns the edits, their turn indices, the state after each edit, and the path offsets.
        """
        first_edges = self._chosen[self._first_rows * len(STATES) + states]
        lengths = self._lengths[first_edges]
        offsets = arrays.sizes_to_offsets(lengths)
        edges = np.empty(offsets[-1], np.intp)
        edges[offsets[:-1]] = first_edges
        for level, jumps in enumerate(self._jumps):
            stride = 1 << level
            positions = arrays.concat_ranges(
                offsets[:-1], np.clip(lengths - stride, 0, stride)
            )
            edges[positions + stride] = jumps[edges[positions]]
        return (
            self._edits[edges],
            self._turns[edges],
            self._targets[edges] % len(STATES),
            offsets,
        )

    def _rank(self, sources: np.ndarray, targets: np.ndarray, n_nodes: int) -> None:
        """Rank the optimal edges. A sentinel self-loop edge terminates every audit string."""
        sentinel = len(sources)
        starts = arrays.run_starts(sources)

        def select_best_edges(ranks: np.ndarray) -> np.ndarray:
            best_edges = np.full(n_nodes, sentinel, np.int32)
            sort_keys = ranks[:-1] << 32 | np.arange(sentinel)
            best_edges[sources[starts]] = (
                np.minimum.reduceat(sort_keys, starts) & 0xFFFFFFFF
            )
            return best_edges

        ranks, lengths = np.append(self._edits + 1, 0), np.append(
            np.ones(sentinel, int), 0
        )
        # A node's edges have distinct edit codes, so longer prefixes never change this selection.
        jumps, self._jumps = (
            np.append(select_best_edges(ranks)[targets], np.int32(sentinel)),
            [],
        )
        while (jumps != sentinel).any():
            self._jumps.append(jumps)
            ranks = np.unique(ranks << 32 | ranks[jumps], return_inverse=True)[1]
            lengths = lengths + lengths[jumps]
            jumps = jumps[jumps]
        self._ranks, self._lengths, self._targets = ranks, lengths, targets
        self._chosen = select_best_edges(ranks)


def _build_edges(
    roles: np.ndarray, penalties: np.ndarray, rows: np.ndarray, costs: EditCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge weights and target nodes, indexed by turn, state and edit."""
    weights, targets = np.empty((2, len(roles), len(STATES), len(EDIT_CODES)), np.int64)
    row_start = rows[:, None] * len(STATES)
    penalty = penalties[:, None]
    next_row_start = row_start + len(STATES)
    keep_cost = np.where(_CAN_KEEP[roles], penalty, INFINITE_COST)
    weights[:, :, DELETE], targets[:, :, DELETE] = costs.delete, next_row_start + STATES
    weights[:, :, INSERT], targets[:, :, INSERT] = (
        costs.insert,
        row_start + EXPECTED_NEXT_ROLE,
    )
    weights[:, :, KEEP], targets[:, :, KEEP] = (
        keep_cost,
        next_row_start + roles[:, None],
    )
    weights[:, :, REROLE], targets[:, :, REROLE] = (
        costs.rerole + penalty,
        next_row_start + EXPECTED_NEXT_ROLE,
    )
    return weights, targets
