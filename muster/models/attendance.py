"""Attendance forecasting for shifts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    floor,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from muster.operators.skew import salted_join
from muster.storage.scratch import materialize
from muster.storage.snapshots import StoredTable

# Segments with fewer past shifts than this fall back to a broader segment.
MIN_SEGMENT_SHIFTS = 3
_GLOBAL_SEGMENT = "all"


def _build_segment_columns() -> list[tuple[Column, Column]]:
    """Return a shift's (segment, attendance unit) column pairs, from most to least specific.

    Attendance is usually close to ``max_attendees`` when the host sets it, so those segments use
    it as the unit.
    """
    capacity = when(col("max_attendees") > 0, col("max_attendees"))
    size_bucket = concat(lit("size "), floor(log2(capacity)))
    category = concat(lit("category "), col("campaign_id"))
    return [
        (concat(category, lit(", "), size_bucket), capacity),
        (when(capacity.isNotNull(), concat(category, lit(", any size"))), capacity),
        (when(capacity.isNotNull(), "any size"), capacity),
        (category, lit(1)),
        (lit(_GLOBAL_SEGMENT), lit(1)),
    ]


def _explode_segments(shifts: DataFrame) -> DataFrame:
    segments = [
        struct(lit(level).alias("breadth"), name.alias("segment"), unit.alias("unit"))
        for level, (name, unit) in enumerate(_build_segment_columns())
    ]
    exploded = shifts.select("id", "attendee_count", inline(array(*segments)))
    return exploded.dropna(subset=["segment"])


@dataclass(frozen=True)
class AttendanceModel:
    """Predicts attendance as the median of past shifts with a similar category and capacity.

    The median minimizes absolute error and is robust to outliers such as rallies. The model
    consists only of ``medians``, a small table that organizers can inspect.
    """

    medians: DataFrame

    @classmethod
    def fit(cls, past_shifts: DataFrame) -> AttendanceModel:
        """Train on the rows of the ``shifts`` table that have an ``attendee_count``."""
        attendance = col("attendee_count") / col("unit")
        medians = (
            _explode_segments(past_shifts.dropna(subset=["attendee_count"]))
            .groupBy("segment")
            .agg(
                count("*").alias("shifts"),
                percentile_approx(attendance, 0.5).alias("median"),
            )
            .filter(
                (col("shifts") >= MIN_SEGMENT_SHIFTS)
                | (col("segment") == _GLOBAL_SEGMENT)
            )
        )
        return cls(materialize(medians, "medians"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AttendanceModel:
        """Load the latest model saved at ``path``."""
        return cls(StoredTable(spark, path).read())

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path``."""
        StoredTable(spark, path).write(self.medians)

    def predict(self, shifts: DataFrame) -> DataFrame:
        """Return each shift's ``predicted`` attendance, with the global median as ``baseline``."""
        global_median = F.max(when(col("segment") == _GLOBAL_SEGMENT, col("median")))
        fallback_order = when(col("median").isNotNull(), col("breadth"))
        predicted = min_by(col("median") * col("unit"), fallback_order)
        return (
            salted_join(_explode_segments(shifts), self.medians, ["segment"], "left")
            .groupBy(col("id").alias("event_id"), "attendee_count")
            .agg(
                greatest(predicted, lit(0.0)).alias("predicted"),
                zeroifnull(global_median).alias("baseline"),
            )
        )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the predictions and of the baseline."""
    actual = col("attendee_count")
    return predictions.agg(
        count(actual).alias("counted_shifts"),
        avg(F.abs(actual - col("predicted"))).alias("mean_error"),
        avg(F.abs(actual - col("baseline"))).alias("baseline_mean_error"),
    )
