"""Prediction of the probability that a contact is supportive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    log,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from muster.functions.support import is_scored, is_supportive
from muster.models.logistic import fit_logistic, with_probability
from muster.operators.skew import find_hot_groups, salted_join
from muster.session import run_concurrently
from muster.storage.scratch import materialize
from muster.storage.snapshots import SnapshotStore

# Past answers are aggregated by each of these keys.
_HISTORY_KEYS = ("voter_zip", "actionkit_id", "person_id")
_FEATURES = ("area_leaning", "account_leaning", "voter_leaning", "known_as", "channel")
# Prior weights, as pseudo-counts. The prior is 0.5 for a ZIP and the ZIP's rate for a person.
_AREA_PRIOR, _PERSON_PRIOR = 10, 1


def label_contacts(contacts: DataFrame) -> DataFrame:
    """Return distinct timestamped contacts with a ``supportive`` label, null if unscored."""
    supportive = when(is_scored(), is_supportive()).alias("supportive")
    timestamped = contacts.dropna(subset=["contacted_at"])
    return timestamped.select(
        "contact_id", "contacted_at", "channel", *_HISTORY_KEYS, supportive
    ).distinct()


@dataclass(frozen=True)
class SupportModel:
    """Predicts support from past answers for the same account, voter and ZIP.

    Requires ``actionkit_id``, ``person_id``, ``voter_zip`` and ``channel``, all nullable.
    """

    tallies: dict[str, DataFrame]
    regression: PipelineModel

    @classmethod
    def fit(cls, contacts: DataFrame) -> SupportModel:
        """Train on the materialized output of ``label_contacts``."""
        examples = contacts.dropna(subset=["supportive"])

        def count_answers(key: str) -> DataFrame:
            grouped = examples.dropna(subset=[key]).groupBy(key)
            counts = struct(
                count("*").alias("all"), count_if("supportive").alias("yes")
            )
            return materialize(grouped.agg(counts.alias(f"{key}_answers")), "tally")

        count_dfs = run_concurrently(
            contacts.sparkSession,
            *(partial(count_answers, key) for key in _HISTORY_KEYS),
        )
        counts_by_key = dict(zip(_HISTORY_KEYS, count_dfs))
        features_df = _with_features(
            examples, counts_by_key, own_answer=col("supportive")
        )
        return cls(
            counts_by_key, fit_logistic(features_df, _FEATURES, "supportive", prior=0.5)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SupportModel:
        """Load the latest model saved at ``path``."""
        folder = SnapshotStore(spark, path).location()
        counts_by_key = {
            key: spark.read.parquet(f"{folder}/{key}") for key in _HISTORY_KEYS
        }
        return cls(counts_by_key, PipelineModel.load(f"{folder}/regression"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the regression model and its answer counts as one snapshot at ``path``."""

        def write_snapshot(folder: str) -> None:
            writers = {
                key: counts_df.write.parquet for key, counts_df in self.tallies.items()
            }
            writers["regression"] = self.regression.save
            run_concurrently(
                spark, *(partial(writers[name], f"{folder}/{name}") for name in writers)
            )

        SnapshotStore(spark, path).publish(write_snapshot)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a supportive answer to a materialized DataFrame."""
        features_df = _with_features(
            df, self.tallies, own_answer=lit(None).cast("boolean")
        )
        return with_probability(self.regression, features_df).select(
            *df.columns, "probability"
        )


def _with_features(
    df: DataFrame, counts_by_key: dict[str, DataFrame], own_answer: Column
) -> DataFrame:
    """Add features, excluding each row's ``own_answer`` from the counts to avoid target leakage."""
    joined = df
    for key, counts_df in counts_by_key.items():
        joined = salted_join(
            joined, counts_df, [key], "left", find_hot_groups(df, [key])
        )

    def smoothed_rate(key: str, prior: Column, prior_weight: int) -> Column:
        counts = col(f"{key}_answers")
        positives = zeroifnull(counts["yes"] - zeroifnull(own_answer.cast("int")))
        total = zeroifnull(counts["all"] - own_answer.isNotNull().cast("int"))
        return (positives + prior * prior_weight) / (total + prior_weight)

    def log_odds(column: str) -> Column:
        return log(try_divide(col(column), 1 - col(column)))

    def round_to_quarter(value: Column) -> Column:
        return zeroifnull(rint(value * 4) / 4)

    area_rate = col("area_share")
    return (
        joined.withColumn(
            "area_share", smoothed_rate("voter_zip", lit(0.5), _AREA_PRIOR)
        )
        .withColumn(
            "account_share", smoothed_rate("actionkit_id", area_rate, _PERSON_PRIOR)
        )
        .withColumn("voter_share", smoothed_rate("person_id", area_rate, _PERSON_PRIOR))
        .withColumns(
            {
                "area_leaning": round_to_quarter(log_odds("area_share")),
                "account_leaning": round_to_quarter(
                    log_odds("account_share") - log_odds("area_share")
                ),
                "voter_leaning": round_to_quarter(
                    log_odds("voter_share") - log_odds("area_share")
                ),
                "known_as": concat_ws(
                    "+",
                    when(col("actionkit_id").isNotNull(), "account"),
                    when(col("person_id").isNotNull(), "voter"),
                ),
            }
        )
    )
