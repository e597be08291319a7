"""Repair conversations with minimum-cost edits so that roles alternate, and record the edits.

Conversations are split into *parts* with a bounded number of turns; nearly all fit in one part.
The parts of a longer conversation are distributed across the cluster. For every pair of
``edit_paths`` states, each part computes the minimum cost and the rank of the lexicographically
smallest audit string. A pass over these small summaries selects the state at every part boundary,
and each part is then repaired independently. The result is the same as without splitting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_first,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    struct,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm import arrays, edit_paths
from muster.llm.corpus import require, sanitize_text
from muster.llm.edit_paths import (
    ASSISTANT,
    CLOSING_INSERTIONS,
    INFINITE_COST,
    STATES,
    EditCosts,
    EditPaths,
)
from muster.llm.tasks import map_batches, short_lived_shuffles
from muster.operators.skew import find_hot_groups, number_rows, salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

FAULT_TYPES = ("blank", "duplicate", "truncated")
_BLANK, _DUPLICATE, _TRUNCATED, _SOUND = range(4)
_WHITESPACE = " \t\n\v\f\r"
# Role initials and the role names that repairs assign, indexed by ``edit_paths`` role code.
_ROLE_INITIALS = (None, "s", "u", "a")
_ROLE_NAMES = (None, None, "user", "assistant")
_VALID_TRANSITIONS = [
    role * len(STATES) + int(edit_paths.EXPECTED_NEXT_ROLE[role]) for role in STATES[1:]
]
# The last part may end in any state, since insertions can always complete the conversation.
_UNCONSTRAINED_STATE = -1
_PART_SCHEMA = (
    "conv_id long, part long, blank long, duplicate long, truncated long, illegal long, "
    "is_whole boolean, first_role int, last_role int, cost long, audit string, "
    "turns array<struct<turn: long, role: string, text: string, edit: string>>"
)
_SUMMARY_SCHEMA = "conv_id long, part long, costs binary, ranks binary"


@dataclass(frozen=True)
class RepairResult:
    """The materialized output of ``repair_conversations``.

    ``parts`` holds the ordered, repaired ``turns`` for each ``conv_id`` and zero-based ``part``.
    ``outline`` holds ``gaps`` and ``n_parts`` for each conversation.
    """

    parts: DataFrame
    outline: DataFrame

    def turns(self) -> DataFrame:
        """Return one row per repaired turn.

        The columns are ``conv_id``, ``position``, ``turn``, ``role``, ``text`` and ``edit``.
        Positions are zero-based. ``turn`` keeps its input value and is null for inserted turns.
        """
        window = self._in_order().rowsBetween(Window.unboundedPreceding, -1)
        sizes_df = self.parts.select("conv_id", "part", "n_turns")
        offset = zeroifnull(F.sum("n_turns").over(window)).alias("first")
        parts_df = self.parts.join(
            sizes_df.select("conv_id", "part", offset), ["conv_id", "part"]
        )
        exploded_df = parts_df.select("conv_id", "first", posexplode("turns"))
        return exploded_df.selectExpr("conv_id", "first + pos AS position", "col.*")

    def report(self) -> DataFrame:
        """Return repair metrics for each ``conv_id``.

        The metrics are ``gaps``, a count for each of ``FAULT_TYPES``, ``illegal``, ``cost`` and
        ``audit``. ``gaps`` counts missing turn numbers between the first and last turn, and
        ``illegal`` counts adjacent pairs whose roles do not alternate. Both describe the input.
        """
        transition = lag("last_role").over(self._in_order()) * len(STATES) + col(
            "first_role"
        )
        illegal_at_boundary = zeroifnull(
            (~transition.isin(_VALID_TRANSITIONS)).cast("long")
        )
        audits = array_sort(collect_list(struct("part", "audit")))["audit"]
        totals_df = (
            self.parts.withColumn("illegal", col("illegal") + illegal_at_boundary)
            .groupBy("conv_id")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in (*FAULT_TYPES, "illegal", "cost")
                ),
                array_join(audits, "").alias("audit"),
            )
        )
        return self.outline.select("conv_id", "gaps").join(totals_df, "conv_id")

    def digests(self) -> DataFrame:
        """Return ``repaired_sha256`` per ``conv_id``, hashing its turns as ``role:text`` lines.

        SHA-256 digests cannot be merged, so the parts of a long conversation are streamed through
        a single hash in order.
        """
        lines = expr(
            "array_join(transform(turns, t -> t.role || ':' || t.text), char(10))"
        )
        texts_df = self.parts.select(
            "conv_id", "part", "is_whole", lines.alias("lines")
        )
        short_digests_df = texts_df.filter("is_whole").select(
            "conv_id", sha2("lines", 256)
        )
        long_df = texts_df.filter("NOT is_whole").repartition("conv_id")
        sorted_df = long_df.sortWithinPartitions("conv_id", "part")
        return map_batches(
            sorted_df, "conv_id long, repaired_sha256 string", _hash_conversations
        ).union(short_digests_df)

    @staticmethod
    def _in_order() -> WindowSpec:
        return Window.partitionBy("conv_id").orderBy("part")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 2048
) -> RepairResult:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are ordered by ``turn`` (nulls first), then role, then text. Roles are identified by their
    first letter: ``s``, ``u`` or ``a``. Each row gets at most one fault, the first that applies:
    *blank* (whitespace only), *duplicate* (same role and text as an earlier turn) or *truncated*
    (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. Ties
    between minimum-cost repairs go to the lexicographically smallest audit string. Inserted turns
    have empty text.

    Null roles and texts are treated as empty, repeated rows count as duplicates, and rows with a
    null ``conv_id`` are dropped. Texts are never shortened, other columns are ignored, and empty
    input returns an empty result. ``part_turns`` limits how many turns of one conversation a task
    holds at once and does not affect the result.
    """
    require(part_turns > 0, "part_turns must be positive")
    df = turns.filter("conv_id IS NOT NULL").select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    with short_lived_shuffles(turns.sparkSession):
        outline_df = _build_outline(df, part_turns)
        if get_observed_metrics(outline_df)["long"]:
            joined_df = salted_join(
                df, outline_df.filter("n_parts > 1"), ["conv_id"], "left"
            )
            short_df, long_df = (
                joined_df.filter(f"n_parts IS {null_check}").select(df.columns)
                for null_check in ("NULL", "NOT NULL")
            )
            parts_df = _repair_short_conversations(short_df, costs, part_turns)
            parts_df = parts_df.unionByName(
                _repair_long_conversations(long_df, costs, part_turns)
            )
        else:
            parts_df = _repair_short_conversations(df, costs, part_turns)
    return RepairResult(parts_df, outline_df)


def _repair_short_conversations(
    df: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    # The window functions can reuse this partitioning, which lets Spark skip the second shuffle.
    flagged_df = _flag_faults(df.repartition("conv_id"), part_turns, are_long=False)
    boundary_states = {
        "enters": lit(edit_paths.START),
        "leaves": lit(_UNCONSTRAINED_STATE),
    }
    return _repair_parts(flagged_df.withColumns(boundary_states), "conv_id", costs)


def _repair_long_conversations(
    df: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    turns_df = materialize(df, "long-turns")
    flagged_df = materialize(
        _flag_faults(turns_df, part_turns, are_long=True), "diagnosed-turns"
    )
    parts_df = _repair_parts(
        flagged_df.join(_compute_boundary_states(flagged_df, costs), "key"),
        "key",
        costs,
    )
    release_materialized(turns_df, flagged_df)
    return parts_df


def _build_outline(df: DataFrame, part_turns: int) -> DataFrame:
    span = try_subtract(F.max("turn"), F.min("turn"))
    outline_df = df.groupBy("conv_id").agg(
        zeroifnull(span - count_distinct("turn") + 1).alias("gaps"),
        expr(f"1 + (count(*) - 1) div {part_turns}").alias("n_parts"),
    )
    return materialize(outline_df, "conversations", long=count_if(col("n_parts") > 1))


def _flag_faults(df: DataFrame, part_turns: int, are_long: bool) -> DataFrame:
    """Add the ``position``, ``part``, part ``key`` and ``fault`` columns.

    Skew detection runs only when ``are_long`` is set, since only long conversations or their
    repeated turns can form hot groups.
    """
    dedup_keys = ["conv_id", "role", "text"]
    hot_convs, hot_turns = (
        find_hot_groups(df, keys) if are_long else {}
        for keys in (["conv_id"], dedup_keys)
    )
    order = [asc_nulls_first("turn"), "role", "text"]
    positioned_df = number_rows(df, ["conv_id"], order, "position", hot_convs)
    ranked_df = number_rows(positioned_df, dedup_keys, ["position"], "copy", hot_turns)
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", _BLANK)
        .when(col("copy") > 1, _DUPLICATE)
        .when(~last_char.isin(*".!?"), _TRUNCATED)
        .otherwise(_SOUND)
    )
    part = expr(f"(position - 1) div {part_turns}")
    return ranked_df.withColumns(
        {"part": part, "key": _part_key(part), "fault": fault}
    ).drop("copy")


def _part_key(part: Column) -> Column:
    return xxhash64("conv_id", part)


def _compute_boundary_states(flagged_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the optimal start (``enters``) and end (``leaves``) state for each part ``key``."""
    metadata_df = (
        flagged_df.drop("text")
        .repartition("key")
        .sortWithinPartitions("key", "position")
    )
    summaries_df = map_batches(metadata_df, _SUMMARY_SCHEMA, _summarize_parts, costs)
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    states_df = map_batches(
        sorted_df,
        "conv_id long, part long, enters int, leaves int",
        _select_boundary_states,
        costs,
    )
    return states_df.select(_part_key(col("part")).alias("key"), "enters", "leaves")


def _repair_parts(df: DataFrame, partition_key: str, costs: EditCosts) -> DataFrame:
    sorted_df = df.repartition(partition_key).sortWithinPartitions("key", "position")
    parts_df = map_batches(sorted_df, _PART_SCHEMA, _repair_batches, costs)
    return materialize(parts_df.withColumn("n_turns", size("turns")), "repaired-parts")


def _iter_part_batches(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield tables of complete parts with the roles, penalties and offsets for ``EditPaths``."""
    penalties = np.array([INFINITE_COST, INFINITE_COST, costs.truncated, 0])
    for table in arrays.rebatch_by_key(batches, "key"):
        initials = pc.utf8_slice_codeunits(table["role"], 0, 1)
        roles = pc.index_in(initials, pa.array(_ROLE_INITIALS)).fill_null(
            edit_paths.OTHER_ROLE
        )
        offsets = np.append(arrays.run_starts(table["key"].to_numpy()), len(table))
        yield table, roles.to_numpy(), penalties[table["fault"].to_numpy()], offsets


def _summarize_parts(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[list]:
    """Yield each part's cost and rank matrices, indexed by end state and start state.

    Each end state is solved as a separate ``EditPaths`` sequence.
    """
    for table, roles, penalties, offsets in _iter_part_batches(batches, costs):
        starts, sizes = np.repeat([offsets[:-1], np.diff(offsets)], len(STATES), axis=1)
        turns = arrays.concat_ranges(starts, sizes)
        end_states = np.resize(STATES, len(starts))
        sequences = roles[turns], penalties[turns], arrays.sizes_to_offsets(sizes)
        paths = EditPaths(*sequences, _end_costs(end_states, costs), costs)
        matrix_offsets = np.arange(len(offsets)) * len(STATES) ** 2
        matrices = (
            arrays.to_binary_array(m.ravel(), matrix_offsets)
            for m in (paths.costs, paths.ranks())
        )
        yield [
            *(table[name].take(offsets[:-1]) for name in ("conv_id", "part")),
            *matrices,
        ]


def _select_boundary_states(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[list]:
    """Select the minimum-cost states between parts, breaking ties by smallest audit string.

    All audit strings of a part cover the same turns and end on its last turn, so none is a prefix
    of another, and later parts cannot change their lexicographic order.
    """
    for table in arrays.rebatch_by_key(batches, "conv_id"):
        part_costs, ranks = (
            arrays.flat_bytes(table[name])[0]
            .view(np.int64)
            .reshape(-1, len(STATES), len(STATES))
            for name in ("costs", "ranks")
        )
        start_states, end_states = np.empty((2, len(table)), np.int32)
        best_end = np.empty((len(table), len(STATES)), np.int8)
        for start, stop in pairwise(
            [*arrays.run_starts(table["conv_id"].to_numpy()), len(table)]
        ):
            cost_to_go = CLOSING_INSERTIONS * costs.insert
            for part in reversed(range(start, stop)):
                totals = np.minimum(
                    part_costs[part] + cost_to_go[:, None], INFINITE_COST
                )
                cost_to_go, best_end[part] = (
                    totals.min(axis=0),
                    np.lexsort((ranks[part], totals), 0)[0],
                )
            state = edit_paths.START
            for part in range(start, stop):
                start_states[part], state = state, best_end[part][state]
                end_states[part] = state
            end_states[stop - 1] = _UNCONSTRAINED_STATE
        yield [table["conv_id"], table["part"], start_states, end_states]


def _end_costs(states: np.ndarray, costs: EditCosts) -> np.ndarray:
    constrained = np.where(states[:, None] == STATES, 0, INFINITE_COST)
    return np.where(
        states[:, None] == _UNCONSTRAINED_STATE,
        CLOSING_INSERTIONS * costs.insert,
        constrained,
    )


def _repair_batches(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[list]:
    for table, roles, penalties, offsets in _iter_part_batches(batches, costs):
        part_starts = offsets[:-1]
        start_states, end_states = (
            table[name].to_numpy()[part_starts] for name in ("enters", "leaves")
        )
        paths = EditPaths(
            roles, penalties, offsets, _end_costs(end_states, costs), costs
        )
        edits, turns, states, path_offsets = _append_closing_insertions(
            *paths.follow(start_states), end_states == _UNCONSTRAINED_STATE
        )

        is_illegal = ~np.isin(
            np.roll(roles, 1) * len(STATES) + roles, _VALID_TRANSITIONS
        )
        is_illegal[part_starts] = False
        faults = table["fault"].to_numpy()
        flags = [
            *(faults == fault for fault in (_BLANK, _DUPLICATE, _TRUNCATED)),
            is_illegal,
        ]
        yield [
            *(table[name].take(part_starts) for name in ("conv_id", "part")),
            *(np.add.reduceat(flag, part_starts, dtype=np.int64) for flag in flags),
            (table["part"].to_numpy()[part_starts] == 0)
            & (end_states == _UNCONSTRAINED_STATE),
            roles[part_starts],
            roles[offsets[1:] - 1],
            paths.costs[np.arange(len(part_starts)), start_states],
            arrays.to_binary_array(edit_paths.EDIT_CODES[edits], path_offsets).cast(
                pa.string()
            ),
            _apply_edits(table, edits, turns, states, path_offsets),
        ]


def _append_closing_insertions(
    edits: np.ndarray,
    turns: np.ndarray,
    states: np.ndarray,
    offsets: np.ndarray,
    is_last: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Append the insertions needed for each conversation to end on an assistant turn."""
    n_inserts = CLOSING_INSERTIONS[states[offsets[1:] - 1]] * is_last
    positions = np.repeat(offsets[1:], n_inserts)
    roles = arrays.concat_ranges(ASSISTANT + 1 - n_inserts, n_inserts)
    return (
        np.insert(edits, positions, edit_paths.INSERT),
        np.insert(turns, positions, 0),
        np.insert(states, positions, roles),
        offsets + arrays.sizes_to_offsets(n_inserts),
    )


def _apply_edits(
    table: pa.Table,
    edits: np.ndarray,
    turns: np.ndarray,
    states: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    is_retained = edits != edit_paths.DELETE
    edits = edits[is_retained]
    states = states[is_retained]
    source_rows = table.take(
        pa.array(turns[is_retained], mask=edits == edit_paths.INSERT)
    )
    turn, role, text = (
        source_rows[name].combine_chunks() for name in ("turn", "role", "text")
    )
    fields = {
        "turn": turn,
        "role": pc.if_else(
            edits == edit_paths.KEEP, role, pa.array(_ROLE_NAMES).take(states)
        ),
        "text": text.fill_null(""),
        "edit": pa.array(edit_paths.EDIT_CODES.view("S1"), pa.string()).take(edits),
    }
    turn_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(is_retained)[offsets], turn_structs
    )


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        digest, separator = hashlib.sha256(), ""
        for lines in filter(None, map(itemgetter("lines"), conv_parts)):
            digest.update((separator + lines).encode())
            separator = "\n"
        yield [[conv_id], [digest.hexdigest()]]
