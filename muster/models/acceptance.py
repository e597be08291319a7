"""Text-to-sign-up acceptance rates: measurement, prediction and use in a pull's allocation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    weekday,
    when,
    zeroifnull,
)

from muster.functions.clock import wall_clock
from muster.functions.ids import contact_owner_id
from muster.functions.support import is_scored
from muster.models.logistic import fit_logistic, with_probability
from muster.operators.matching import distances
from muster.operators.shifts import compute_shift_quotas
from muster.operators.skew import first_per_group, salted_join
from muster.operators.strict_quota import fill_nearest_first
from muster.settings import ASSUMED_RATE, Rules
from muster.sources.lookups import categories
from muster.sources.tables import Sources
from muster.storage.scratch import materialize
from muster.storage.snapshots import SnapshotStore

# Inclusive upper bound, in miles, of each distance band except the last.
DISTANCE_BANDS = {"near": 5, "middle": 20}
INVITATION_KEY = ("table_name", "external_id", "ak_event_id")

_FEATURES = ("category", "miles", "is_measured", "time_slot", "support")
_MILLIONTHS = 1_000_000


def invitations(sources: Sources) -> DataFrame:
    """Return sent invitations with a known outcome, one row per list, person and shift.

    Includes ``accepted``, ``texted_at``, ``distance`` and the shift's ``category_name`` and
    ``starts_at``. The last three are null where unknown.
    """
    required_columns = [*INVITATION_KEY, "texted_at", "accepted"]
    texts = sources.past_lists.select(*required_columns, "zip").dropna(
        subset=required_columns
    )
    shifts = sources.shifts.join(
        categories(sources.lookups), "campaign_id", "left"
    ).selectExpr("id AS ak_event_id", "zip AS event_zip", "category_name", "starts_at")
    enriched = materialize(salted_join(texts, shifts, ["ak_event_id"], "left"), "texts")
    with_distance = salted_join(
        enriched, distances(sources.zip_pairs), ["event_zip", "zip"], "left"
    )
    return with_distance.groupBy(*INVITATION_KEY, "category_name", "starts_at").agg(
        bool_or("accepted").alias("accepted"),
        F.min("texted_at").alias("texted_at"),
        F.min("distance").alias("distance"),
    )


def acceptance_by_segment(
    invited: DataFrame, assumed_rate: Decimal = ASSUMED_RATE
) -> DataFrame:
    """Compute acceptance rates per category and distance band, with ratios to ``assumed_rate``."""
    distance = col("distance")
    bands = (when(distance <= miles, band) for band, miles in DISTANCE_BANDS.items())
    band = coalesce(*bands, when(distance.isNull(), "unknown").otherwise("far"))
    return (
        invited.groupBy("category_name", band.alias("band"))
        .agg(count("*").alias("invitations"), count_if("accepted").alias("acceptances"))
        .withColumn("rate", col("acceptances") / col("invitations"))
        .withColumn("times_assumed", col("rate") / float(assumed_rate))
    )


def with_support(rows: DataFrame, contacts: DataFrame, before: datetime) -> DataFrame:
    """Add the ``mean_score`` of each ``external_id``, using contacts earlier than ``before``."""
    scores = (
        contacts.filter(is_scored() & (col("contacted_at") < wall_clock(before)))
        .groupBy(contact_owner_id().alias("external_id"))
        .agg(avg("support_int").alias("mean_score"))
    )
    return rows.join(materialize(scores, "scores"), "external_id", "left")


@dataclass(frozen=True)
class AcceptanceModel:
    """Predicts sign-up probability from category, distance, shift time and support score.

    Requires the columns ``category_name``, ``starts_at``, ``distance`` and ``mean_score``.
    """

    regression: PipelineModel

    @classmethod
    def fit(cls, invited: DataFrame) -> AcceptanceModel:
        """Train on rows labelled by ``accepted``. Empty input falls back to the assumed rate."""
        return cls(
            fit_logistic(
                _with_features(invited), _FEATURES, "accepted", float(ASSUMED_RATE)
            )
        )

    @classmethod
    def learn(cls, sources: Sources, before: datetime) -> AcceptanceModel:
        """Train on all texts and contacts earlier than ``before``."""
        past_invitations = invitations(sources).filter(
            col("texted_at") < wall_clock(before)
        )
        return cls.fit(with_support(past_invitations, sources.contacts, before))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AcceptanceModel:
        """Load the latest model saved at ``path``."""
        return cls(PipelineModel.load(SnapshotStore(spark, path).location()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path``."""
        SnapshotStore(spark, path).publish(self.regression.save)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of a sign-up."""
        return with_probability(self.regression, _with_features(rows)).drop(*_FEATURES)

    def predict_stored(self, rows: DataFrame) -> DataFrame:
        """Predict on a large materialized table, scoring each distinct feature combination once."""
        features_df = _with_features(rows)
        predictions = with_probability(
            self.regression, features_df.select(*_FEATURES).distinct()
        )
        return features_df.join(
            materialize(predictions, "chances"), list(_FEATURES)
        ).drop(*_FEATURES)


def _with_features(rows: DataFrame) -> DataFrame:
    is_weekend = weekday("starts_at") >= 5
    is_evening = hour("starts_at") >= 17
    unknown = lit("unknown")
    return rows.withColumns(
        {
            "category": coalesce("category_name", unknown),
            "miles": zeroifnull(F.round("distance")),
            "is_measured": col("distance").isNotNull(),
            "time_slot": when(is_weekend, "weekend")
            .when(is_evening, "evening")
            .otherwise("day"),
            "support": coalesce(F.round(col("mean_score") * 2).cast("string"), unknown),
        }
    )


@dataclass(frozen=True)
class LearnedRateAllocator:
    """An allocator for ``Pull`` that counts expected sign-ups instead of texts.

    People are assigned to a shift, nearest first, until their sign-up probabilities sum to its
    open places. Nearby, supportive audiences therefore need fewer texts than distant, unsure ones.
    """

    model: AcceptanceModel
    contacts: DataFrame
    as_of: datetime

    def __call__(
        self, candidates: DataFrame, shifts: DataFrame, rules: Rules
    ) -> DataFrame:
        pair_keys = ["external_id", "event_id"]
        eligible = candidates.filter(col("proximity_rank") <= rules.depth)
        open_shifts = compute_shift_quotas(shifts, rules.rate).filter("open_places > 0")
        details = shifts.select("event_id", "category_name", "starts_at").distinct()
        enriched = salted_join(
            eligible, details.join(open_shifts, "event_id", "semi"), ["event_id"]
        )
        deduplicated = first_per_group(
            with_support(enriched, self.contacts, self.as_of),
            pair_keys,
            ["proximity_rank"],
        )
        weight = greatest(F.round(col("probability") * _MILLIONTHS).cast("int"), lit(1))
        scored = self.model.predict_stored(materialize(deduplicated, "options"))
        assigned = fill_nearest_first(
            scored.withColumn("weight", weight),
            open_shifts.withColumn("room", col("open_places") * _MILLIONTHS),
        )
        return scored.select(*candidates.columns, "probability").join(
            assigned, pair_keys, "semi"
        )


def expected_turnout(assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return open places, texts and expected sign-ups per shift for a ``LearnedRateAllocator``."""
    totals = assignment.groupBy("event_id").agg(
        count("*").alias("texts"), F.sum("probability").alias("expected_rsvps")
    )
    capacity = compute_shift_quotas(shifts, ASSUMED_RATE).select(
        "event_id", "open_places"
    )
    return capacity.join(totals, "event_id", "left").fillna(0, totals.columns[1:])
