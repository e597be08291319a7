"""Reports on allocation results per shift, per person and in total."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    min_by,
    percentile_approx,
    sort_array,
    when,
    zeroifnull,
)

from muster.functions.capacity import is_open, open_places, texts_needed
from muster.operators.allocation import fits, assign_queue_positions
from muster.operators.components import (
    connected_components,
    label_components,
    link_by_key,
)
from muster.operators.matching import join_zips_in_radius
from muster.operators.shifts import SELECTION_KEY
from muster.operators.skew import group_window, estimate_task_count
from muster.session import literal_table, union_all
from muster.settings import Rules
from muster.sources.lookups import states
from muster.sources.tables import Sources

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def coverage(
    candidates: DataFrame, assignment: DataFrame, shifts: DataFrame, rate: Decimal
) -> DataFrame:
    """Report texts needed, people in range and people assigned per shift, title and capacity."""
    shift_details = shifts.select(
        *SELECTION_KEY,
        col("title").alias("event_title"),
        "event_date",
        "capacity",
        open_places().alias("rsvps_needed"),
        texts_needed(open_places(), rate).alias("texts_needed"),
    )
    count_columns = ("closest_event", "all_users", "assigned_users")

    def is_sufficient(column: str) -> Column:
        return when(col(column) >= col("texts_needed"), 1).otherwise(0)

    return (
        _count_people(candidates, assignment, SELECTION_KEY)
        .join(shift_details, list(SELECTION_KEY))
        .groupBy("event_id", *shift_details.columns[len(SELECTION_KEY) :])
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .withColumn("sufficient_phones_closest", is_sufficient("closest_event"))
        .withColumn("sufficient_phones_all", is_sufficient("all_users"))
    )


def build_shift_sheet(shifts: DataFrame) -> DataFrame:
    """Return the details of each selected shift for operator review before matching."""
    combo = col("combo") if "combo" in shifts.columns else lit(None).cast("string")
    return shifts.select(
        *SELECTION_KEY,
        *("job_id", "starts_at", "event_state", "radius", "capacity", "attendee_count"),
        col("title").alias("event_title"),
        combo.alias("combo"),
    )


def review_sheet(
    shifts: DataFrame,
    candidates: DataFrame,
    assignment: DataFrame,
    rendered_shifts: DataFrame,
) -> DataFrame:
    """Add ``candidates``, ``assigned`` and ``listed`` counts to the ``build_shift_sheet`` output.

    Assigned people count as ``listed`` only if their shift is in ``rendered_shifts``, the shifts
    whose message text could be generated.
    """
    join_keys = list(SELECTION_KEY)
    counts = _count_people(candidates, assignment, join_keys).select(
        *join_keys,
        col("all_users").alias("candidates"),
        col("assigned_users").alias("assigned"),
    )
    return (
        build_shift_sheet(shifts)
        .join(counts, join_keys, "left")
        .join(
            rendered_shifts.select(*join_keys, lit(True).alias("listed")),
            join_keys,
            "left",
        )
        .withColumn("listed", when(col("listed"), col("assigned")))
        .fillna(0, ["candidates", "assigned", "listed"])
    )


def summarize_shift_fill(
    candidates: DataFrame, assignment: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Compare assigned texts to the quota of each shift in ``quotas`` and add a ``fill`` status."""
    surplus = zeroifnull("assigned_users") - col("quota")
    fill_status = (
        when(col("quota") == 0, "full")
        .when(col("all_users").isNull(), "unreached")
        .when(surplus < 0, "short")
        .when(surplus > 0, "over")
        .otherwise("met")
    )
    counts = _count_people(candidates, assignment, ["event_id"])
    return quotas.join(counts, "event_id", "left").select(
        "event_id",
        "quota",
        zeroifnull("assigned_users").alias("assigned"),
        zeroifnull("assigned_nearest").alias("assigned_nearest"),
        surplus.alias("surplus"),
        fill_status.alias("fill"),
    )


def _count_people(
    candidates: DataFrame, assignment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def tag_rows(df: DataFrame, is_assigned: bool) -> DataFrame:
        is_nearest = col("proximity_rank") == 1
        return df.select(
            *keys, is_nearest.alias("nearest"), lit(is_assigned).alias("chosen")
        )

    is_nearest = col("nearest")
    is_assigned = col("chosen")
    return (
        tag_rows(candidates, False)
        .unionByName(tag_rows(assignment, True))
        .groupBy(*keys)
        .agg(
            count_if(~is_assigned).alias("all_users"),
            count_if(~is_assigned & is_nearest).alias("closest_event"),
            count_if(is_assigned).alias("assigned_users"),
            count_if(is_assigned & is_nearest).alias("assigned_nearest"),
        )
    )


def stage_counts(
    sources: Sources,
    shifts: DataFrame,
    audience: DataFrame,
    candidates: DataFrame,
    assignment: DataFrame,
) -> DataFrame:
    """Return the ``row_count`` per pull ``stage``; ``stops_pull`` flags empty stages that abort it."""
    # Derive the pre-sampling match count from per-ZIP counts to avoid building the matches.
    zip_counts = audience.groupBy("zip").agg(count("*").alias("rows"))
    matches = (
        join_zips_in_radius(shifts, sources.zip_pairs)
        .groupBy("zip")
        .count()
        .join(zip_counts, "zip")
    )
    state_names = states(sources.lookups).dropna().toDF("event_state", "state_name")
    shift_states = (
        shifts.join(state_names, "event_state")
        .select("event_id", "state_name")
        .distinct()
    )
    assigned_counts = (
        assignment.groupBy("event_id").count().join(shift_states, "event_id", "left")
    )

    totals = [
        shifts.agg(count("*").alias("shifts")),
        audience.agg(count("*").alias("audience")),
        matches.agg(F.sum(col("count") * col("rows")).alias("matches")),
        candidates.agg(count("*").alias("candidates")),
        assigned_counts.agg(
            F.sum("count").alias("assigned"),
            F.sum(when(col("state_name").isNotNull(), col("count"))).alias("listed"),
        ),
    ]
    stages = (
        total.unpivot([], total.columns, "stage", "row_count") for total in totals
    )
    return (
        union_all(stages)
        .withColumn("row_count", zeroifnull("row_count"))
        .withColumn(
            "stops_pull", expr("stage IN ('shifts', 'matches') AND row_count = 0")
        )
    )


def audience_outcomes(
    audience: DataFrame, candidates: DataFrame, assignment: DataFrame, depth: int
) -> DataFrame:
    """Report why each person was or was not invited."""
    candidate_stats = candidates.groupBy("external_id").agg(
        count("*").alias("options"),
        F.min("distance").alias("nearest_distance"),
        F.min(when(is_open(), col("proximity_rank"))).alias("first_open_rank"),
    )
    outcome = (
        when(col("event_id").isNotNull(), "assigned")
        .when(col("options").isNull(), "out_of_range")
        .when(col("first_open_rank") <= depth, "crowded_out")
        .when(col("first_open_rank") > depth, "open_beyond_five")
        .otherwise("all_full")
    )
    return (
        audience.select("external_id")
        .distinct()
        .join(candidate_stats, "external_id", "left")
        .join(assignment.select("external_id", "event_id"), "external_id", "left")
        .select(
            "external_id",
            outcome.alias("outcome"),
            zeroifnull("options").alias("options"),
            "nearest_distance",
            "event_id",
        )
    )


def rate_sweep(
    candidates: DataFrame, rates: Sequence[Decimal], depth: int
) -> DataFrame:
    """Report people, shifts and mean distance per proximity rank for each of ``rates``.

    Queue positions do not depend on the rate, so all rates share one ranking and one shuffle. A
    candidate within quota at one rate is within quota at all lower rates, so a count of qualifying
    rates is enough. A candidate is selected at each qualifying rate where no nearer one qualifies.
    """
    sorted_rates = sorted(set(rates))
    fit_count = sum(fits(rate).cast("int") for rate in sorted_rates).alias("fitting")
    preceding_window = group_window(["external_id"]).orderBy("proximity_rank")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rates = array(*(lit(rate).cast("decimal(9,6)") for rate in sorted_rates))
    selected_rates = F.slice(
        all_rates, col("settled") + 1, col("fitting") - col("settled")
    )
    per_shift = (
        assign_queue_positions(candidates, depth, sorted_rates[0])
        .select("external_id", "proximity_rank", "event_id", "distance", fit_count)
        .filter("fitting > 0")
        .repartition(estimate_task_count(candidates), "external_id")
        .withColumn("settled", zeroifnull(F.max("fitting").over(preceding_window)))
        .filter("fitting > settled")
        .withColumn("rate", explode(selected_rates))
        .groupBy("rate", "proximity_rank", "event_id")
        .agg(count("*").alias("people"), F.sum("distance").alias("miles"))
    )
    totals = per_shift.groupBy("rate", "proximity_rank").agg(
        F.sum("people").alias("people"),
        count("*").alias("shifts"),
        (F.sum("miles") / F.sum("people")).alias("mean_distance"),
    )
    grid = literal_table(
        candidates.sparkSession,
        {"rate": "decimal(9,6)", "proximity_rank": "int"},
        [(rate, rank) for rate in rates for rank in range(1, depth + 1)],
    )
    return grid.join(totals, grid.columns, "left").fillna(0, ["people", "shifts"])


def _first_fit_value(column: str, rate: Decimal) -> Column:
    """Return an aggregate that takes ``column`` from a person's nearest candidate within quota."""
    return min_by(column, when(fits(rate), col("proximity_rank")))


def turnout_rollup(assignment: DataFrame, rate: Decimal) -> DataFrame:
    """Roll up turnout by state, category and day. ``depth`` is the number of grouped columns."""
    dimensions = ("event_state", "category_name", "event_date")
    depth = len(dimensions) - bit_count(grouping_id())
    totals = assignment.rollup(*dimensions).agg(
        depth.cast("int").alias("depth"),
        count("*").alias("people"),
        count_distinct("phone").alias("phones"),
        count_distinct("event_id").alias("shifts"),
        (count("*") * lit(rate)).cast("double").alias("expected_rsvps"),
        avg("distance").alias("mean_distance"),
    )
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))


def travel_quantiles(assignment: DataFrame) -> DataFrame:
    """Estimate distance quantiles per state and category using mergeable sketches."""
    quantiles = percentile_approx("distance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return assignment.groupBy("event_state", "category_name").agg(
        count("*").alias("people"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
        F.max("distance").alias("max_miles"),
    )


def competing_events(candidates: DataFrame, rules: Rules) -> DataFrame:
    """Report pairs of sign-up events that share nearby people, and how many are assigned to each.

    People are pre-aggregated by their nearest events and assigned event before generating pairs.
    """
    # One aggregate per rank has a fixed size, which is faster than collecting a list.
    per_rank = (
        F.max(when(col("proximity_rank") == rank, col("mobilize_id")))
        for rank in range(1, rules.depth + 1)
    )
    events = sort_array(array(*per_rank))
    event_set_counts = (
        assign_queue_positions(candidates, rules.depth)
        .groupBy("external_id")
        .agg(
            events.alias("events"),
            _first_fit_value("mobilize_id", rules.rate).alias("winner"),
        )
        .groupBy("events", "winner")
        .agg(count("*").alias("people"))
    )

    def count_assigned_to(event_column: str) -> Column:
        return F.sum(
            when(col("winner") == col(event_column), col("people")).otherwise(0)
        )

    pairs = (
        event_set_counts.withColumn("mobilize_id_a", explode("events"))
        .withColumn("mobilize_id_b", explode("events"))
        .filter("mobilize_id_a < mobilize_id_b")
        .groupBy("mobilize_id_a", "mobilize_id_b")
        .agg(
            F.sum("people").alias("shared"),
            count_assigned_to("mobilize_id_a").alias("won_by_a"),
            count_assigned_to("mobilize_id_b").alias("won_by_b"),
        )
    )
    pool_sizes = (
        candidates.filter(col("proximity_rank") <= rules.depth)
        .groupBy("mobilize_id")
        .count()
    )
    return (
        pairs.join(pool_sizes.toDF("mobilize_id_a", "pool_a"), "mobilize_id_a")
        .join(pool_sizes.toDF("mobilize_id_b", "pool_b"), "mobilize_id_b")
        .withColumn("overlap", expr("shared / (pool_a + pool_b - shared)"))
        .select(
            "mobilize_id_a",
            "mobilize_id_b",
            "shared",
            "overlap",
            "won_by_a",
            "won_by_b",
        )
    )


def independent_event_groups(candidates: DataFrame) -> DataFrame:
    """Group sign-up events into connected components linked by shared people or shifts."""
    shifts = candidates.select("event_id", "mobilize_id").distinct()
    edges = link_by_key(candidates, ["external_id"], "mobilize_id").unionByName(
        link_by_key(shifts, ["event_id"], "mobilize_id")
    )
    # All of a person's events are in one component, so count them once, at their nearest event.
    events = (
        candidates.groupBy("mobilize_id")
        .agg(count_if(col("proximity_rank") == 1).alias("people"))
        .join(
            connected_components(edges).toDF("mobilize_id", "component"),
            "mobilize_id",
            "left",
        )
        .withColumn("component", coalesce("component", "mobilize_id"))
    )
    labelled = label_components(
        events,
        F.min("mobilize_id").alias("group_id"),
        count("*").alias("group_events"),
        F.sum("people").alias("group_people"),
    )
    return labelled.drop("component", "people")
