"""Nearest-first allocation under hard quotas.

The result matches a sequential greedy algorithm that sorts all pairs by distance, shift and
person, and accepts each pair whose person is unassigned and whose shift has capacity. Most of
those decisions are independent, so each iteration resolves in parallel all pairs whose outcome
is already determined:

* A person's best remaining pair is *accepted* if the shift would still have capacity even if
  every pair ranked ahead of it were accepted.
* A pair is *rejected* if the people ranked ahead of it with no better option already fill the shift.

The first pair in the global order always meets one of these conditions, which guarantees
termination. In practice, each iteration resolves most of the remaining pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lit,
    row_number,
    when,
    zeroifnull,
)

from muster.operators.skew import (
    HotGroups,
    group_window,
    find_hot_groups,
    running_totals,
    salted_join,
)
from muster.session import union_all
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

_PAIR_COLUMNS = ("external_id", "event_id", "distance", "weight")
_SHIFT_KEYS = ["event_id"]


def fill_nearest_first(pairs: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return at most one pair per person, accepted nearest first while its shift has capacity.

    Args:
        pairs: A few distinct ``event_id`` values per ``external_id``, with their ``distance`` and
            an optional positive integer ``weight`` (the capacity consumed, 1 by default).
        capacities: One row per ``event_id`` with its available capacity in ``room``.
    """
    if "weight" not in pairs.columns:
        pairs = pairs.withColumn("weight", lit(1))
    pairs = materialize(pairs.select(*_PAIR_COLUMNS), "pairs")
    hot = find_hot_groups(pairs, _SHIFT_KEYS)
    capacities = capacities.select("event_id", "room").filter("room > 0")

    # Best pairs are not known yet; the only effect is that the first iteration rejects nothing.
    pending = salted_join(pairs, capacities, _SHIFT_KEYS, hot=hot).withColumn(
        "is_best", lit(False)
    )
    results = []
    pending_count = count_if(~col("accepted"))
    while True:
        result = materialize(
            _resolve_pending_pairs(pending, hot), "decisions", open=pending_count
        )
        results.append(result)
        if not get_observed_metrics(result)["open"]:
            break
        unresolved = result.filter("NOT accepted")
        hot = hot and find_hot_groups(unresolved, _SHIFT_KEYS)
        pending = _with_remaining_capacity(unresolved, result.filter("accepted"), hot)
    accepted = materialize(
        union_all(results).filter("accepted").select(*_PAIR_COLUMNS), "accepted"
    )
    release_materialized(pairs, *results)
    return accepted


def _preference_window() -> WindowSpec:
    return group_window(["external_id"]).orderBy("distance", "event_id")


def _resolve_pending_pairs(pending: DataFrame, hot: HotGroups) -> DataFrame:
    """Flag accepted pairs, and drop rejected pairs and the other pairs of assigned people."""
    weight = col("weight")
    best_pair_weight = when(col("is_best"), weight).otherwise(0)
    amounts = {"asked": weight, "firm": best_pair_weight}
    with_totals = running_totals(
        pending, _SHIFT_KEYS, ["distance", "external_id"], amounts, hot
    )
    feasible = with_totals.filter(col("firm") - best_pair_weight < col("room")).select(
        *_PAIR_COLUMNS, "room", (col("asked") - weight < col("room")).alias("is_safe")
    )
    flags = {
        "is_best": row_number().over(_preference_window()) == 1,
        "accepted": first("is_safe").over(_preference_window()),
    }
    return feasible.withColumns(flags).filter("is_best OR NOT accepted")


def _with_remaining_capacity(
    unresolved: DataFrame, accepted: DataFrame, hot: HotGroups
) -> DataFrame:
    """Subtract accepted weight from the capacity available to lower-ranked pairs.

    Pairs flagged ``is_safe`` are still guaranteed to fit, so their capacity is unchanged.
    """
    used_capacity = accepted.groupBy("event_id").agg(F.sum("weight").alias("taken"))
    deduction = when(col("is_safe"), 0).otherwise(zeroifnull("taken"))
    return salted_join(unresolved, used_capacity, _SHIFT_KEYS, "left", hot).select(
        *_PAIR_COLUMNS, "is_best", (col("room") - deduction).alias("room")
    )
