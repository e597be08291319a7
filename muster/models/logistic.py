"""Training and evaluation of logistic regression on discretized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    floor,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from muster.session import literal_table
from muster.storage.scratch import materialize

_NUM_HASHED_FEATURES = 2**13
_SCORE_BINS = 10_000


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, prior: float
) -> PipelineModel:
    """Fit a model of the boolean ``label_col`` on categorical and rounded numeric features.

    Identical examples are first aggregated into weighted rows, so the data is read once and the
    optimizer iterates over a small table. One pseudo-observation, positive with probability
    ``prior``, keeps the model defined when there is little or no training data.
    """
    grouped = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    pseudo_counts = literal_table(
        examples.sparkSession,
        {"label": "double", "weight": "double"},
        [(1, prior), (0, 1 - prior)],
    )
    weighted = grouped.agg(count("*").cast("double").alias("weight")).unionByName(
        pseudo_counts, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=feature_cols, outputCol="_features"
    )
    regression = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        probabilityCol="_chances",
        rawPredictionCol="",
        predictionCol="",
        regParam=1e-3,
        tol=1e-5,
    )
    training_df = hasher.transform(materialize(weighted.hint("rebalance"), "examples"))
    model = regression.fit(training_df)
    # Clear the training summary: it would ship the session to every task, and Spark cannot
    # serialize a session that has observed a query.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([hasher, model])


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability``, rounded to six decimals to hide summation-order noise."""
    probability = F.round(vector_to_array(col("_chances"))[1], 6)
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def evaluate_predictions(
    predictions: DataFrame, label_col: str, baseline: float
) -> DataFrame:
    """Return one row of evaluation metrics for ``probability`` and the constant ``baseline``.

    The area under the ROC curve is approximated from a histogram with a fixed number of bins.
    """
    label = col(label_col).cast("double")
    probability = col("probability")
    bins = (
        predictions.dropna(subset=[label_col])
        .groupBy(floor(probability * _SCORE_BINS).alias("bin"))
        .agg(
            count("*").alias("rows"),
            F.sum(label).alias("yes"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label) ** 2).alias("error"),
            F.sum((baseline - label) ** 2).alias("baseline_error"),
        )
        .withColumn("no", col("rows") - col("yes"))
    )
    # Mann-Whitney U: each positive counts the negatives in lower bins plus half of those in its own.
    u_statistic = aggregate(
        sort_array(collect_list(struct("bin", "yes", "no"))),
        expr("named_struct('wins', 0D, 'lower', 0D)"),
        lambda acc, x: struct(
            (acc.wins + x.yes * (acc.lower + x.no / 2)).alias("wins"),
            (acc.lower + x.no).alias("lower"),
        ),
    )["wins"]

    def compute_mean(sum_col: str) -> Column:
        return try_divide(F.sum(sum_col), F.sum("rows"))

    return bins.agg(
        zeroifnull(F.sum("rows")).alias("labelled_rows"),
        compute_mean("yes").alias("actual_rate"),
        compute_mean("expected").alias("mean_probability"),
        try_divide(u_statistic, F.sum("yes") * F.sum("no")).alias("auc"),
        compute_mean("error").alias("brier_score"),
        compute_mean("baseline_error").alias("baseline_brier_score"),
    )
