"""Match people to shifts within range and rank each person's options.

Everyone in a ZIP has the same shifts in range, so all per-ZIP work is done on the small *offers*
table before people are joined. The result is the *candidates* table: one row per person and
sign-up event, with the sampled shift and its ``proximity_rank``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    md5,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from muster.operators.skew import (
    SALT,
    first_per_group,
    fits_broadcast,
    group_window,
    find_hot_groups,
    nulls_last,
    salt_hot_keys,
    salted_join,
    estimate_task_count,
    total_bytes,
)
from muster.session import run_concurrently
from muster.settings import Rules
from muster.storage.scratch import materialize

NAME_COLUMNS = ("first_name", "last_name")
# Tie-breaking order when a person has multiple eligible rows.
_PERSON_ORDER = ("phone", "zip", *NAME_COLUMNS, "state")
_PERSON_ROW = "person_row"
_OFFER_COLUMNS = (
    "mobilize_id",
    "event_id",
    "request_id",
    "distance",
    "capacity",
    "attendee_count",
)
# Typical number of shifts in range per person.
_FAN_OUT = 20
# ZIPs are hashed into this many buckets so that any set of them can be broadcast.
_ZIP_SLOTS = 2**22


@dataclass(frozen=True)
class MatchResult:
    """Match candidates, with names kept separately to avoid repeating them on every row."""

    candidates: DataFrame
    names: DataFrame | None = None

    @property
    def name_key(self) -> list[str]:
        """The join key between ``candidates`` and ``names``."""
        return [name for name in self.names.columns if name not in NAME_COLUMNS]

    def with_names(self, df: DataFrame) -> DataFrame:
        """Join a subset of the candidates to the names from their source audience rows."""
        if self.names is None:
            return df
        return df.join(self.names, self.name_key)

    def stored(self) -> MatchResult:
        """Return a copy with the candidates materialized for reuse across steps."""
        return MatchResult(materialize(self.candidates, "candidates"), self.names)


def distances(zip_pairs: DataFrame) -> DataFrame:
    """Return the ``distance`` from each ``event_zip`` to each home ``zip``."""
    return zip_pairs.withColumnsRenamed({"zip_1": "event_zip", "zip_2": "zip"})


def join_zips_in_radius(
    shifts: DataFrame, zip_pairs: DataFrame, radius: int | None = None
) -> DataFrame:
    """Join each shift to every ``zip`` within ``radius``, defaulting to the shift's own radius."""
    max_distance = col("radius") if radius is None else lit(radius)
    return shifts.join(distances(zip_pairs), "event_zip").filter(
        col("distance") <= max_distance
    )


def prefilter_near_shifts(
    audience: DataFrame, shifts: DataFrame, zip_pairs: DataFrame
) -> DataFrame:
    """Filter ``audience`` to rows in range of a shift without shuffling it.

    Hash collisions may let a few false positives through.
    """
    bucket = pmod(xxhash64("zip"), _ZIP_SLOTS)
    buckets_in_range = (
        join_zips_in_radius(shifts, zip_pairs).select(bucket.alias("_slot")).distinct()
    )
    return audience.join(
        broadcast(buckets_in_range), bucket == col("_slot"), "left_semi"
    )


def match_by_radius(
    audience: DataFrame,
    shifts: DataFrame,
    zip_pairs: DataFrame,
    rules: Rules = Rules(),
    nearest_only: bool = False,
) -> MatchResult:
    """Match people to the shifts whose radius covers their ZIP.

    ``nearest_only`` limits the result to the top ``rules.depth`` ranks. Those rows are identical
    to the full result's, but events that cannot rank that high are pruned before joining people.
    """
    spark = audience.sparkSession
    location_keys = ["zip", "state"] if rules.same_state else ["zip"]
    columns = ["external_id", "phone", *location_keys]

    def prepare_homes() -> DataFrame:
        with_location = audience.dropna(subset=location_keys)
        deduplicated = first_per_group(
            with_location, ["external_id", *location_keys], _PERSON_ORDER
        )
        return materialize(deduplicated.select(*columns, *NAME_COLUMNS), "homes")

    def prepare_offers() -> DataFrame:
        materialized = _materialize_offers(
            _build_offers(shifts, zip_pairs, location_keys)
        )
        if nearest_only:
            materialized = _materialize_offers(
                _prune_offers_by_depth(materialized, shifts, location_keys, rules.depth)
            )
        return materialized

    homes, offers = run_concurrently(spark, prepare_homes, prepare_offers)
    num_partitions = estimate_task_count(homes)
    # Both branches sample and rank a person's matches in the task that produces them, to avoid
    # shuffling the largest table of a pull.
    if fits_broadcast(offers):
        people = homes.select(columns).repartition(num_partitions, "external_id")
        candidates = _draw_and_rank(
            people.join(broadcast(offers), location_keys), rules.seed
        )
    else:
        people = homes.select(columns)
        candidates = _match_with_shuffle_join(
            people, offers, location_keys, num_partitions, rules.seed, nearest_only
        )
    if nearest_only:
        candidates = candidates.filter(col("proximity_rank") <= rules.depth)
    return MatchResult(
        candidates, homes.select("external_id", *location_keys, *NAME_COLUMNS)
    )


def match_by_radius_or_school(
    students: DataFrame,
    shifts: DataFrame,
    schools: DataFrame,
    zip_pairs: DataFrame,
    rules: Rules = Rules(),
) -> MatchResult:
    """Match students to campus shifts that are in range of their home or at their school.

    ``schools`` maps ``mobilize_id`` to ``school_name``. A student matched only by school gets
    their actual distance if known, and null otherwise. The OR condition is rewritten as a single
    equi-join by giving each student three join keys: home ZIP, school and both.
    """
    state_keys = ["state"] if rules.same_state else []
    shifts = shifts.join(schools, "mobilize_id", "semi").withColumnRenamed(
        "event_state", "state"
    )
    campus_shifts = shifts.join(schools.dropna(), "mobilize_id")
    without_distance = campus_shifts.withColumn("distance", lit(None).cast("double"))
    with_distance = campus_shifts.join(distances(zip_pairs), "event_zip")
    offers = (
        join_zips_in_radius(shifts, zip_pairs)
        .select(_make_route("zip", None), *state_keys, *_OFFER_COLUMNS)
        .unionByName(
            without_distance.select(
                _make_route(None, "school_name"), *state_keys, *_OFFER_COLUMNS
            )
        )
        .unionByName(
            with_distance.select(
                _make_route("zip", "school_name"), *state_keys, *_OFFER_COLUMNS
            )
        )
    )
    school_col = "institution_name"
    join_keys = ["route", *state_keys]
    # Use a row number as a surrogate key for each student's rows so matches need not carry names.
    person_window = group_window(["external_id"]).orderBy(
        *nulls_last([*_PERSON_ORDER, school_col])
    )
    numbered = students.withColumn(_PERSON_ROW, row_number().over(person_window))
    materialized_students, materialized_offers = run_concurrently(
        students.sparkSession,
        lambda: materialize(numbered, "students"),
        lambda: _materialize_offers(offers),
    )
    people = materialized_students.select(
        "external_id", _PERSON_ROW, "phone", "zip", *state_keys, school_col
    )
    routes = array(
        _make_route("zip", None),
        _make_route(None, school_col),
        _make_route("zip", school_col),
    )
    route = explode(array_distinct(routes))
    num_partitions = estimate_task_count(materialized_students)
    if fits_broadcast(materialized_offers):
        people = people.repartition(num_partitions, "external_id").withColumn(
            "route", route
        )
        matches = people.join(broadcast(materialized_offers), join_keys)
    else:
        people = people.withColumn("route", route)
        matches = salted_join(
            people,
            materialized_offers,
            join_keys,
            hot=find_hot_groups(people, join_keys, _FAN_OUT),
        )
        matches = matches.repartition(num_partitions, "external_id")
    candidates = _draw_and_rank(matches.drop("route", school_col), rules.seed)
    return MatchResult(
        candidates,
        materialized_students.select("external_id", _PERSON_ROW, *NAME_COLUMNS),
    )


def select_nearest_open_shift(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Return the nearest offer per group, breaking ties by earliest start and then lowest id."""
    return first_per_group(offers, keys, ["distance", "starts_at", "event_id"])


def residents(audience: DataFrame) -> DataFrame:
    """Pre-aggregate the audience for counting distinct people over sets of ZIPs.

    People with a single ZIP, the vast majority, are aggregated into one row per ZIP. Anyone with
    several keeps a row in each. Summing ``people`` over distinct ``resident`` values is exact.
    """
    homes = audience.select("external_id", "zip").dropna().distinct()
    has_one_home = _has_single_home()
    resident = struct(
        has_one_home.alias("is_zip"),
        when(has_one_home, col("zip")).otherwise(col("external_id")).alias("name"),
    )
    keyed = homes.select("zip", resident.alias("resident"))
    return keyed.groupBy("zip", "resident").agg(count("*").alias("people"))


def _make_route(zip_col: str | None, school_col: str | None) -> Column:
    fields = {"home": zip_col, "school": school_col}
    return struct(
        *(
            (col(column) if column else lit(None).cast("string")).alias(field)
            for field, column in fields.items()
        )
    ).alias("route")


def _materialize_offers(offers: DataFrame) -> DataFrame:
    return materialize(offers, "offers", bytes=total_bytes(offers))


def _match_with_shuffle_join(
    homes: DataFrame,
    offers: DataFrame,
    location_keys: list[str],
    num_partitions: int,
    seed: int,
    group_offers: bool,
) -> DataFrame:
    """Build the candidates with a shuffle join when the offers are too large to broadcast.

    People and offers are co-partitioned by ZIP, with hot ZIPs salted. Only the matches of the few
    people with multiple homes need another shuffle. Set ``group_offers`` when each ZIP has few
    offers: they are collected into one ``menu`` row, so single-home matches need no window sort.
    """
    hot = find_hot_groups(homes, location_keys, _FAN_OUT)
    homes = homes.withColumn("is_only", _has_single_home())
    location_offers = (
        _group_offers_by_location(offers, location_keys) if group_offers else offers
    )
    people, location_offers, join_keys = salt_hot_keys(
        homes.filter("is_only"), location_offers, location_keys, hot
    )
    single_home_matches = people.repartition(num_partitions, *join_keys).join(
        location_offers, join_keys
    )
    if group_offers:
        candidates = _draw_and_rank_grouped_offers(
            single_home_matches, [*location_keys, "external_id", "phone"], seed
        )
    else:
        candidates = _draw_and_rank(
            single_home_matches, seed, colocated_by=join_keys
        ).drop("is_only", SALT)
    multi_home_matches = salted_join(
        homes.filter("NOT is_only").drop("is_only"), offers, location_keys, hot=hot
    )
    return candidates.unionByName(_draw_and_rank(multi_home_matches, seed))


def _group_offers_by_location(offers: DataFrame, location_keys: list[str]) -> DataFrame:
    """Collect each location's offers into ``menu``, with one nested array per event.

    The struct fields are ordered so that offers sort in rank order.
    """
    offer = struct(
        *(
            "distance",
            "event_id",
            isnull("mobilize_id").alias("is_unlinked"),
            "mobilize_id",
        ),
        *("request_id", "capacity", "attendee_count"),
    )
    events = offers.repartition(*location_keys).groupBy(*location_keys, "mobilize_id")
    shifts = events.agg(collect_list(offer).alias("shifts"))
    return shifts.groupBy(*location_keys).agg(collect_list("shifts").alias("menu"))


def _draw_and_rank_grouped_offers(
    people: DataFrame, columns: list[str], seed: int
) -> DataFrame:
    """Sample and rank like ``_draw_and_rank``, for people with all offers in one ``menu`` array."""

    def make_sort_key(offer: Column) -> Column:
        return struct(_lot(seed, offer["event_id"]).alias("lot"), offer.alias("offer"))

    def sample_shift(shifts: Column) -> Column:
        sampled = array_min(transform(shifts, make_sort_key))["offer"]
        return when(size(shifts) == 1, shifts[0]).otherwise(sampled)

    ranked = posexplode(sort_array(transform("menu", sample_shift))).alias(
        "nearer", "offer"
    )
    return people.select(*columns, ranked).select(
        *columns,
        *(f"offer.{name}" for name in _OFFER_COLUMNS),
        (col("nearer") + 1).alias("proximity_rank"),
    )


def _lot(seed: int, event_id: Column) -> Column:
    return md5(concat_ws("|", lit(str(seed)), "external_id", event_id))


def _has_single_home() -> Column:
    return count("*").over(group_window(["external_id"])) == 1


def _build_offers(
    shifts: DataFrame, zip_pairs: DataFrame, location_keys: list[str]
) -> DataFrame:
    """Return one row per ZIP and shift in range, keeping the earliest request covering the ZIP."""
    in_range = join_zips_in_radius(shifts, zip_pairs).withColumnRenamed(
        "event_state", "state"
    )
    earliest = first_per_group(
        in_range, ["event_id", "mobilize_id", "zip"], ["request_id"]
    )
    return earliest.select(*location_keys, *_OFFER_COLUMNS)


def _prune_offers_by_depth(
    offers: DataFrame, shifts: DataFrame, location_keys: list[str], depth: int
) -> DataFrame:
    """Drop offers that rank behind ``depth`` other events regardless of which shifts are sampled.

    If an event's shifts share a ZIP, state and radius, either all or none are in range, so
    sampling only affects the shift id. Other events are always kept, because their shifts in
    range may differ between a person's homes.
    """
    site = struct("event_zip", "event_state", "radius")
    single_site_events = (
        shifts.groupBy("mobilize_id", "event_id", "event_zip", "event_state")
        .agg(F.max("radius").alias("radius"))
        .groupBy("mobilize_id")
        .agg(
            (F.min(site) == F.max(site)).alias("single_site"),
            F.min("event_id").alias("lowest_id"),
            F.max("event_id").alias("highest_id"),
        )
        .filter("single_site")
    )

    def make_rank_key(event_id_col: str) -> Column:
        return struct("distance", col(event_id_col).alias("event_id"), "mobilize_id")

    with_id_bounds = offers.join(single_site_events, "mobilize_id", "left")
    worst_case = with_id_bounds.filter("event_id = highest_id").select(
        *location_keys, make_rank_key("highest_id").alias("cutoff")
    )
    rank = row_number().over(group_window(location_keys).orderBy("cutoff"))
    cutoffs = worst_case.withColumn("nth", rank).filter(col("nth") == depth)
    may_qualify = col("lowest_id").isNull() | (
        make_rank_key("lowest_id") <= col("cutoff")
    )
    return (
        with_id_bounds.join(cutoffs, location_keys, "left")
        .filter(col("cutoff").isNull() | may_qualify)
        .select(*offers.columns)
    )


def _draw_and_rank(
    matches: DataFrame, seed: int, colocated_by: Sequence[str] = ()
) -> DataFrame:
    """Sample one shift per person and event, and rank each person's events by distance.

    ``colocated_by`` lists columns that are constant per person and already partition ``matches``.
    """
    person_keys = ["external_id", *colocated_by]
    sampling_hash = _lot(seed, col("event_id"))
    person_columns = (
        name for name in (*_PERSON_ORDER, _PERSON_ROW) if name in matches.columns
    )
    tie_breakers = ["distance", "request_id", *person_columns]
    sampled = first_per_group(
        matches, [*person_keys, "mobilize_id"], [sampling_hash, *tie_breakers]
    )

    nearest_first = nulls_last(["distance", "event_id", "mobilize_id"])
    rank = row_number().over(group_window(person_keys).orderBy(*nearest_first))
    return sampled.withColumn("proximity_rank", rank)
