"""Geographic coverage reports that do not require an allocation.

These reports pre-aggregate people by ZIP to avoid join fan-out between people and shifts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_union_agg,
    lit,
    when,
    zeroifnull,
)

from muster.functions import sketches
from muster.functions.capacity import is_open
from muster.operators.matching import (
    distances,
    select_nearest_open_shift,
    join_zips_in_radius,
    residents,
)
from muster.operators.shifts import BULK, SIGNUP, get_event_shift_pairs, filter_upcoming
from muster.operators.skew import first_per_group, find_hot_groups, salted_join
from muster.session import literal_table
from muster.sources.tables import Sources
from muster.storage.scratch import materialize


def request_diagnosis(
    sources: Sources, requested_shifts: DataFrame, audience: DataFrame
) -> DataFrame:
    """Count the shifts and people passing each check per request, and report the first failure."""
    requests = sources.job_requests.filter(col("kind").isin(SIGNUP, BULK))
    requested_shifts = materialize(requested_shifts, "shifts")

    existing_shifts = sources.shifts.selectExpr("id AS event_id")
    event_shifts = get_event_shift_pairs(sources.shift_links).join(
        existing_shifts, "event_id"
    )
    targets = event_shifts.select(lit(SIGNUP), "mobilize_id").union(
        existing_shifts.select(lit(BULK), "event_id")
    )
    target_counts = targets.toDF("kind", "target").groupBy("kind", "target").count()
    target = when(col("kind") == SIGNUP, col("mobilize_id")).otherwise(
        col("ak_event_id")
    )

    usable_counts = (
        requested_shifts.select("request_id", "event_id", is_open().alias("is_open"))
        .distinct()
        .groupBy("request_id")
        .agg(
            count("*").alias("usable_shifts"), count_if("is_open").alias("open_shifts")
        )
    )
    areas = join_zips_in_radius(
        requested_shifts.filter(is_open()), sources.zip_pairs
    ).select("request_id", "zip")
    people_counts = (
        _with_resident_counts(areas.distinct(), audience)
        .drop("zip")
        .distinct()
        .groupBy("request_id")
        .agg(F.sum("people").alias("people"))
    )

    failure_reasons = {
        "named_shifts": "no_shift",
        "usable_shifts": "not_eligible",
        "open_shifts": "full",
        "people": "nobody_in_range",
    }
    failures = (
        when(col(column) == 0, reason) for column, reason in failure_reasons.items()
    )
    return (
        requests.withColumn("target", target)
        .join(
            target_counts.withColumnRenamed("count", "named_shifts"),
            ["kind", "target"],
            "left",
        )
        .join(usable_counts, "request_id", "left")
        .join(people_counts, "request_id", "left")
        .fillna(0, list(failure_reasons))
        .select("request_id", "job_id", *failure_reasons)
        .withColumn("verdict", coalesce(*failures, lit("ok")))
    )


def radius_needed(
    quotas: DataFrame, audience: DataFrame, zip_pairs: DataFrame
) -> DataFrame:
    """For each shift with a positive quota, find the smallest radius with enough people to meet it."""
    positive_quotas = quotas.filter("quota > 0")
    areas = distances(zip_pairs).join(positive_quotas, "event_zip", "left_semi")
    distance_window = Window.partitionBy("event_zip").orderBy("distance")
    cumulative_counts = (
        _with_resident_counts(areas, audience)
        .groupBy("event_zip", "resident", "people")
        .agg(F.min("distance").alias("distance"))
        .groupBy("event_zip", "distance")
        .agg(F.sum("people").alias("people"))
        .withColumn("within", F.sum("people").over(distance_window))
    )
    meets_quota = col("within") >= col("quota")
    return (
        positive_quotas.join(cumulative_counts, "event_zip", "left")
        .groupBy("event_id", "quota")
        .agg(
            zeroifnull(F.sum("people")).alias("people_in_reach"),
            F.min(when(meets_quota, col("distance"))).alias("needed_miles"),
            F.min(when(meets_quota, col("within"))).alias("people_within"),
        )
    )


def _with_resident_counts(areas: DataFrame, audience: DataFrame) -> DataFrame:
    """Join ``areas`` to the audience's ``residents`` counts on ``zip``."""
    return salted_join(materialize(residents(audience), "residents"), areas, ["zip"])


def estimate_job_reach(
    requested_shifts: DataFrame,
    audience: DataFrame,
    zip_pairs: DataFrame,
    radii: Sequence[int],
) -> DataFrame:
    """Estimate the distinct people in range of any of a job's shifts, per job and radius.

    Builds one HLL sketch per ZIP, then merges the sketches in range of each job.
    """
    requested_shifts = materialize(
        requested_shifts.select("job_id", "event_id", "event_zip"), "shifts"
    )
    radius = explode(lit(list(radii)))
    zip_sketches = audience.groupBy("zip").agg(
        sketches.build_hll_sketch("external_id").alias("sketch")
    )
    reach_estimates = (
        requested_shifts.select("job_id", "event_zip")
        .distinct()
        .join(distances(zip_pairs), "event_zip")
        .groupBy("job_id", "zip")
        .agg(F.min("distance").alias("distance"))
        .join(zip_sketches, "zip")
        .withColumn("radius", radius)
        .filter("distance <= radius")
        .groupBy("job_id", "radius")
        .agg(sketches.estimate(hll_union_agg("sketch")).alias("people"))
    )
    return (
        requested_shifts.groupBy("job_id")
        .agg(count_distinct("event_id").alias("shifts"))
        .withColumn("radius", radius)
        .join(reach_estimates, ["job_id", "radius"], "left")
        .fillna(0, ["people"])
    )


def event_deserts(
    catalog: DataFrame,
    audience: DataFrame,
    zip_pairs: DataFrame,
    as_of: datetime,
    radius: int,
) -> DataFrame:
    """Return the known ZIPs whose supporters have no upcoming open shift within ``radius``."""
    open_shift_counts = (
        filter_upcoming(catalog, as_of).filter(is_open()).groupBy("event_zip").count()
    )
    open_shift_distance = when(col("count").isNotNull(), col("distance"))
    uncovered_zips = (
        distances(zip_pairs)
        .join(open_shift_counts, "event_zip", "left")
        .groupBy("zip")
        .agg(F.min(open_shift_distance).alias("nearest_distance"))
        .filter(col("nearest_distance").isNull() | (col("nearest_distance") > radius))
    )
    supporter_counts = audience.groupBy("zip").agg(
        count_distinct("external_id").alias("supporters")
    )
    return supporter_counts.join(uncovered_zips, "zip")


def recommend_event_sites(
    uncovered_zips: DataFrame, zip_pairs: DataFrame, radius: int, max_sites: int
) -> DataFrame:
    """Greedily select up to ``max_sites`` ZIPs, each reaching the most still uncovered supporters.

    Each iteration runs one aggregation over the (site, uncovered ZIP) pairs and collects one row.
    """
    pairs_in_range = distances(zip_pairs).filter(col("distance") <= radius)
    coverage = materialize(
        pairs_in_range.join(uncovered_zips.select("zip", "supporters"), "zip"), "covers"
    )
    recommendations = []
    selected_zips = []
    total_gain = 0
    for rank in range(1, max_sites + 1):
        covered = coverage.filter(col("event_zip").isin(selected_zips))
        best_site = (
            coverage.join(covered, "zip", "left_anti")
            .groupBy("event_zip")
            .agg(F.sum("supporters").alias("gain"), count("*").alias("new_zips"))
            .orderBy(desc("gain"), "event_zip")
            .first()
        )
        if best_site is None:
            break
        total_gain += best_site.gain
        selected_zips.append(best_site.event_zip)
        recommendations.append((rank, *best_site, total_gain))
    count_fields = dict.fromkeys(["gain", "new_zips", "total_gain"], "bigint")
    schema = {"pick": "int", "site_zip": "string", **count_fields}
    return literal_table(coverage.sparkSession, schema, recommendations)


def stale_invitations(
    list_rows: DataFrame,
    catalog: DataFrame,
    zip_pairs: DataFrame,
    as_of: datetime,
    radius: int,
) -> DataFrame:
    """Find invitations to upcoming shifts no longer in the catalog; suggest the nearest open one."""
    key_columns = ["table_name", "cell", "zip", "ak_event_id"]
    invitations = list_rows.filter(col("event_date") > as_of.date()).select(key_columns)
    invitations = invitations.dropna(subset=["cell", "ak_event_id"])
    eligible = catalog.groupBy(col("event_id").alias("ak_event_id")).count()
    stale = salted_join(invitations, eligible, ["ak_event_id"], "left").filter(
        col("count").isNull()
    )

    open_shifts = filter_upcoming(catalog, as_of).filter(is_open())
    next_shift_per_zip = first_per_group(
        open_shifts, ["event_zip"], ["starts_at", "event_id"]
    )
    alternatives = select_nearest_open_shift(
        join_zips_in_radius(next_shift_per_zip, zip_pairs, radius), ["zip"]
    )
    return salted_join(
        stale.select(key_columns).distinct(),
        alternatives.selectExpr("zip", "event_id AS new_event_id", "distance"),
        ["zip"],
        "left",
        find_hot_groups(invitations, ["zip"]),
    ).select(*key_columns, "new_event_id", "distance")
