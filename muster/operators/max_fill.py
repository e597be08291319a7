"""Maximum assignment of people to shifts under hard quotas.

Solved as a maximum flow problem with the push-relabel algorithm (Goldberg and Tarjan, 1988),
processing all shifts in parallel. People with the same options are interchangeable, so they are
aggregated into counts called *parties*; a dense urban ZIP reduces to a few rows.

Each person is initially assigned to their nearest shift. A shift's *height* is a lower bound on
the number of reassignments needed to reach a shift with spare capacity. Each iteration pushes
excess from overflowing shifts to lower ones and relabels the heights. Once there is a gap in the
heights below all overflowing shifts, no augmenting path remains and the assignment is maximum.

Shifts with spare capacity never push, and a full shift stays full. A party therefore remains
inactive (``resting``) in the initial table until its shift fills, and single-option parties are
never activated. Each iteration shuffles and materializes only the active parties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from muster.operators.skew import (
    HotGroups,
    find_hot_groups,
    number_rows,
    running_totals,
    salted_join,
)
from muster.session import run_concurrently, union_all
from muster.storage.scratch import release_materialized, materialize

# Sentinel height for a full shift with no outgoing residual edges.
_DEAD_END = 2**30
_SHIFT = ["event_id"]
_HAS_CHOICE = "size(options) > 1"


def find_max_assignment(pairs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return a maximum subset of ``pairs`` within the quotas, with at most one per person.

    Args:
        pairs: A few distinct ``event_id`` values per ``external_id``, with their ``distance``.
        quotas: One row per ``event_id`` with its ``quota``.
    """
    pairs, quotas = run_concurrently(
        pairs.sparkSession,
        lambda: materialize(pairs, "pairs"),
        lambda: materialize(
            quotas.select("event_id", "quota").filter("quota > 0"), "quotas"
        ),
    )
    hot = find_hot_groups(pairs, _SHIFT)
    people = materialize(
        _collect_options_per_person(salted_join(pairs, quotas, _SHIFT, hot=hot)),
        "people",
    )

    parties = people.groupBy("options").agg(count("*").alias("people"))
    parties = _run_push_relabel(
        parties.withColumn("event_id", col("options")[0]), quotas
    )

    assigned = salted_join(
        _assign_people_to_shifts(people, parties), quotas, _SHIFT, hot=hot
    )
    ranked = number_rows(assigned, _SHIFT, ["distance", "external_id"], "position", hot)
    return ranked.filter("position <= quota").select(
        "external_id", "event_id", "distance"
    )


def _collect_options_per_person(pairs: DataFrame) -> DataFrame:
    nearest_first = sort_array(collect_list(struct("distance", "event_id")))
    return (
        pairs.groupBy("external_id")
        .agg(nearest_first.alias("pairs"))
        .selectExpr(
            "external_id", "pairs.event_id AS options", "pairs.distance AS distances"
        )
    )


def _run_push_relabel(parties: DataFrame, quotas: DataFrame) -> DataFrame:
    """Reassign parties until no excess can reach a shift with spare capacity."""
    parties = materialize(parties, "parties")
    hot = find_hot_groups(parties.select(explode("options").alias("event_id")), _SHIFT)
    shifts = materialize(_init_labels(quotas, parties), "heights")

    def get_inactive_parties(selected_shifts: DataFrame) -> DataFrame:
        shift_ids = selected_shifts.filter("resting > 0").select("event_id")
        return salted_join(parties.filter(_HAS_CHOICE), shift_ids, _SHIFT, hot=hot)

    active, to_release = parties.limit(0), [shifts]
    while not _is_excess_disconnected(shifts):
        active = active.unionByName(get_inactive_parties(shifts.filter("excess >= 0")))
        pushed = materialize(
            _push_excess(_with_residual_edges(active, shifts, hot), hot), "pushed"
        )
        shifts = materialize(_relabel(shifts, pushed), "heights")
        release_materialized(*to_release)
        active = pushed.drop("exit_height")
        to_release = [pushed, shifts]
    return union_all(
        [active, get_inactive_parties(shifts), parties.filter(f"NOT {_HAS_CHOICE}")]
    )


def _init_labels(quotas: DataFrame, parties: DataFrame) -> DataFrame:
    """Initialize each shift's ``excess`` and ``height``.

    ``places`` is the capacity left for people with multiple options; ``resting`` is their count.
    """
    loads = parties.groupBy("event_id").agg(
        F.sum(when(expr(_HAS_CHOICE), col("people"))).alias("resting"),
        F.sum(when(~expr(_HAS_CHOICE), col("people"))).alias("bound"),
    )
    shifts = quotas.join(loads, "event_id", "left").select(
        "event_id",
        (col("quota") - zeroifnull("bound")).alias("places"),
        zeroifnull("resting").alias("resting"),
    )
    excess = col("resting") - col("places")
    return shifts.withColumns({"excess": excess, "height": (excess >= 0).cast("int")})


def _relabel(shifts: DataFrame, pushed: DataFrame) -> DataFrame:
    """Recompute ``excess`` and relabel each full shift above its lowest residual neighbor."""
    loads = pushed.groupBy("event_id").agg(
        F.sum("people").alias("load"), F.min("exit_height").alias("exit_height")
    )
    inactive_count = when(col("excess") < 0, col("resting")).otherwise(0)
    excess = zeroifnull("load") + inactive_count - col("places")
    # Edges of inactive parties have not been evaluated, so any may lead to spare capacity.
    min_neighbor_height = when(inactive_count > 0, 0).otherwise(col("exit_height"))
    new_height = greatest("height", least(min_neighbor_height + 1, lit(_DEAD_END)))
    return shifts.join(loads, "event_id", "left").select(
        "event_id",
        "places",
        inactive_count.alias("resting"),
        excess.alias("excess"),
        when(excess < 0, 0).otherwise(new_height).alias("height"),
    )


def _is_excess_disconnected(shifts: DataFrame) -> bool:
    # Safe to collect: heights start at 0 and the maximum finite height grows by one per iteration.
    levels = dict(shifts.groupBy("height").agg(F.max("excess")).collect())
    overflowing = [height for height, excess in levels.items() if excess > 0]
    return not overflowing or sum(height < min(overflowing) for height in levels) < min(
        overflowing
    )


def _with_residual_edges(
    parties: DataFrame, shifts: DataFrame, hot: HotGroups
) -> DataFrame:
    """Merge parties by options and shift, and add their edges sorted by height, then excess."""
    edges = parties.select(
        "options",
        col("event_id").alias("at"),
        "people",
        explode("options").alias("event_id"),
    )
    shift_state = struct("height", "excess", "event_id")
    return (
        salted_join(edges, shifts, _SHIFT, hot=hot)
        .groupBy("options", "at")
        .agg(
            F.sum(when(col("event_id") == col("at"), col("people"))).alias("people"),
            sort_array(collect_set(shift_state)).alias("exits"),
        )
        .withColumn(
            "here", F.filter("exits", lambda edge: edge.event_id == col("at"))[0]
        )
        .withColumnRenamed("at", "event_id")
    )


def _push_excess(parties: DataFrame, hot: HotGroups) -> DataFrame:
    """Push each overflowing shift's excess to lower shifts, splitting the last party if needed."""
    lowest = get("exits", 0)
    second_lowest = get("exits", 1)
    movable = when(lowest.height < col("here.height"), col("people")).otherwise(0)
    with_totals = running_totals(
        parties, _SHIFT, [lowest, "options"], {"offered": movable}, hot
    )
    remaining_excess = greatest(col("here.excess") - (col("offered") - movable), lit(0))
    moved = least(movable, remaining_excess)
    splits = array(
        struct("event_id", (col("people") - moved).alias("people")),
        struct(lowest.event_id.alias("event_id"), moved.alias("people")),
    )
    min_neighbor_height = when(col("event_id") == lowest.event_id, second_lowest.height)
    return (
        with_totals.select("options", "exits", inline(splits))
        .filter("people > 0")
        .withColumn("exit_height", min_neighbor_height.otherwise(lowest.height))
        .drop("exits")
    )


def _assign_people_to_shifts(people: DataFrame, parties: DataFrame) -> DataFrame:
    """Assign people with the same options to shifts according to the final party counts."""
    running_total = F.sum("people").over(
        Window.partitionBy("options").orderBy("event_id")
    )
    seat_ranges = (
        parties.groupBy("options", "event_id")
        .agg(F.sum("people").alias("people"))
        .withColumn("last_seat", running_total)
    )
    hot = find_hot_groups(people, ["options"])
    numbered = number_rows(people, ["options"], ["external_id"], "seat", hot)
    distance = element_at(
        "distances", array_position("options", col("event_id")).cast("int")
    )
    return (
        salted_join(numbered, seat_ranges, ["options"], hot=hot)
        .filter("seat > last_seat - people AND seat <= last_seat")
        .select("external_id", "event_id", distance.alias("distance"))
    )
