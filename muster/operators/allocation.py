"""First-fit allocation: assign each person to the nearest shift with remaining text quota.

All functions expect materialized candidates (see ``matching``) and read them more than once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, row_number

from muster.functions.capacity import open_places, text_quota
from muster.operators.skew import (
    HotGroups,
    first_per_group,
    group_window,
    find_hot_groups,
    is_in_groups,
    nulls_last,
    number_rows,
)
from muster.settings import PIN_LIMIT, Pin, Rules

_QUEUE_KEY = ["event_id", "proximity_rank"]
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def assign_queue_positions(
    candidates: DataFrame, depth: int, rate: Decimal | None = None
) -> DataFrame:
    """Return each person's ``depth`` nearest candidates with their ``queue_position``.

    Each shift has one queue per proximity rank, ordered by distance. If ``rate`` is given,
    candidates that cannot be within the quota at that rate may be pruned.
    """
    eligible = candidates.filter(col("proximity_rank") <= depth)
    hot_groups = find_hot_groups(eligible, _QUEUE_KEY)
    if hot_groups and rate:
        eligible = _prune_hot_queues(eligible, hot_groups, rate)
    return number_rows(
        eligible, _QUEUE_KEY, ["distance", "external_id"], "queue_position", hot_groups
    )


def _prune_hot_queues(
    candidates: DataFrame, hot_groups: HotGroups, rate: Decimal
) -> DataFrame:
    """Drop distance groups that start beyond a hot queue's largest quota to avoid sorting them."""
    histogram = candidates.filter(is_in_groups(_QUEUE_KEY, hot_groups)).groupBy(
        *_QUEUE_KEY, "distance"
    )
    histogram = histogram.agg(
        count("*").alias("people"), F.max(open_places()).alias("places")
    )
    window = group_window(_QUEUE_KEY)
    offset = F.sum("people").over(window.orderBy(*nulls_last(["distance"]))) - col(
        "people"
    )
    is_over_quota = offset >= text_quota(F.max("places").over(window), rate)
    over_quota = histogram.withColumn("is_beyond", is_over_quota).filter("is_beyond")
    # Safe to broadcast: one row per hot queue, and fewer than two hot queues per partition.
    cutoffs = broadcast(
        over_quota.groupBy(*_QUEUE_KEY).agg(F.min("distance").alias("too_far"))
    )
    pruned = candidates.join(cutoffs, _QUEUE_KEY, "left").filter(
        "too_far IS NULL OR distance < too_far"
    )
    return pruned.select(candidates.columns)


def fits(rate: Decimal) -> Column:
    """Return whether a candidate's queue position is within the shift's quota at ``rate``."""
    return col("queue_position") <= text_quota(open_places(), rate)


def first_fit(candidates: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each person's nearest candidate within quota, omitting people who have none.

    This runs in a single pass and over-allocates by design: the quota applies to each of a shift's
    queues separately, and people assigned to a nearer shift keep their positions in other queues.
    For hard quotas see ``strict_quota`` and ``max_fill``.
    """
    within_quota = assign_queue_positions(candidates, rules.depth, rules.rate).filter(
        fits(rules.rate)
    )
    return first_per_group(within_quota, ["external_id"], ["proximity_rank"])


def select_nearest_people(candidates: DataFrame, limit: int = PIN_LIMIT) -> DataFrame:
    """Return each shift's ``limit`` nearest candidates, ranked in ``user_rank_for_event``.

    Up to the window group limit threshold, Spark applies the limit in each task before the
    shuffle. Above it, skewed shifts are ranked in slices.
    """
    rank_col = "user_rank_for_event"
    order_by = ["distance", "external_id", "mobilize_id"]
    if limit <= int(candidates.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        window = group_window(["event_id"]).orderBy(*nulls_last(order_by))
        ranked = candidates.withColumn(rank_col, row_number().over(window))
    else:
        ranked = number_rows(candidates, ["event_id"], order_by, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def apply_pin(assignment: DataFrame, candidates: DataFrame, pin: Pin) -> DataFrame:
    """Reassign the nearest people to the pinned shift without refilling the places they vacate."""
    event_id = (
        find_busiest_shift(candidates, pin.nearest_only)
        if pin.event_id is None
        else pin.event_id
    )
    pinned = select_nearest_people(
        candidates.filter(col("event_id") == event_id), pin.limit
    )
    combined = assignment.unionByName(pinned, allowMissingColumns=True)
    assigned = first_per_group(combined, ["external_id"], ["user_rank_for_event"])
    if pin.nearest_only:
        assigned = assigned.filter("user_rank_for_event IS NULL OR proximity_rank = 1")
    return assigned.drop("user_rank_for_event")


def find_busiest_shift(
    candidates: DataFrame, must_be_nearest: bool = False
) -> int | None:
    """Return the id of the shift with the most candidates, breaking ties by lowest id.

    With ``must_be_nearest``, only shifts that are nearest for at least one person are considered.
    """
    shifts = candidates.groupBy("event_id").agg(
        count("*").alias("people"), F.min("proximity_rank").alias("best_rank")
    )
    if must_be_nearest:
        shifts = shifts.filter("best_rank = 1")
    busiest = shifts.orderBy(desc("people"), "event_id").first()
    return busiest.event_id if busiest else None


def get_allowed_pairs(candidates: DataFrame, depth: int) -> DataFrame:
    """Return distinct person-shift pairs among the ``depth`` nearest, with minimum distance."""
    eligible = candidates.filter(col("proximity_rank") <= depth)
    return eligible.groupBy("external_id", "event_id").agg(
        F.min("distance").alias("distance")
    )
