"""Allocation strategies for selecting among a pull's candidates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from muster.operators.allocation import get_allowed_pairs, first_fit
from muster.operators.max_fill import find_max_assignment
from muster.operators.shifts import compute_shift_quotas
from muster.operators.skew import first_per_group
from muster.operators.strict_quota import fill_nearest_first
from muster.settings import Rules

# Takes candidates, shifts and rules, and returns at most one candidate per person.
Allocator = Callable[[DataFrame, DataFrame, Rules], DataFrame]


def _allocate_first_fit(
    candidates: DataFrame, _shifts: DataFrame, rules: Rules
) -> DataFrame:
    return first_fit(candidates, rules)


def _allocate_strict(
    candidates: DataFrame, shifts: DataFrame, rules: Rules
) -> DataFrame:
    capacities = compute_shift_quotas(shifts, rules.rate).withColumnRenamed(
        "quota", "room"
    )
    return _candidates_for_pairs(
        fill_nearest_first(get_allowed_pairs(candidates, rules.depth), capacities),
        candidates,
    )


def _allocate_max_fill(
    candidates: DataFrame, shifts: DataFrame, rules: Rules
) -> DataFrame:
    quotas = compute_shift_quotas(shifts, rules.rate)
    return _candidates_for_pairs(
        find_max_assignment(get_allowed_pairs(candidates, rules.depth), quotas),
        candidates,
    )


def _candidates_for_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each pair's candidate, keeping the nearest if its shift has several sign-up events."""
    matched = candidates.join(pairs, ["external_id", "event_id"], "left_semi")
    return first_per_group(matched, ["external_id"], ["proximity_rank"])


ALLOCATORS: dict[str, Allocator] = {
    "first_fit": _allocate_first_fit,
    "strict": _allocate_strict,
    "max_fill": _allocate_max_fill,
}
