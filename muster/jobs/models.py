"""Jobs that train and evaluate models using a time-based train/test split.

Each saves its model under ``<output>/model`` and one row of metrics under ``<output>/quality``.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.functions.clock import wall_clock
from muster.jobs.campaign import NOW, RULES, resolve_output_folder
from muster.models import acceptance
from muster.models.attendance import AttendanceModel, evaluate_forecast
from muster.models.logistic import evaluate_predictions
from muster.models.support import SupportModel, label_contacts
from muster.session import run_concurrently
from muster.sources.tables import Sources
from muster.storage.scratch import materialize
from muster.storage.snapshots import StoredTable

log = logging.getLogger(__name__)

ACCEPTANCE_CUTOFF = datetime(2020, 2, 20)
SUPPORT_CUTOFF = datetime(2020, 2, 10)


def acceptance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical acceptance rates by category and distance with the assumed rate."""
    invites = acceptance.invitations(Sources.from_folder(spark, data_dir))
    return acceptance.acceptance_by_segment(invites, RULES.rate)


def acceptance_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict which of the latest invitations lead to a sign-up."""
    sources = Sources.from_folder(spark, data_dir)
    invites = acceptance.invitations(sources)
    invites = acceptance.with_support(invites, sources.contacts, ACCEPTANCE_CUTOFF)
    train, test = _split_at_cutoff(
        materialize(invites, "invitations"), "texted_at", ACCEPTANCE_CUTOFF
    )
    model = acceptance.AcceptanceModel.fit(train)
    predictions = model.predict(test).select(
        *acceptance.INVITATION_KEY, "accepted", "probability"
    )
    _store(
        model, evaluate_predictions(predictions, "accepted", float(RULES.rate)), output
    )
    return predictions


def support_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict which of the latest contacts are supportive."""
    contacts = label_contacts(Sources.from_folder(spark, data_dir).contacts)
    train, test = _split_at_cutoff(
        materialize(contacts, "contacts"), "contacted_at", SUPPORT_CUTOFF
    )
    model = SupportModel.fit(train)
    predictions = model.predict(test).select("contact_id", "supportive", "probability")
    predictions = materialize(predictions, "predictions")
    _store(model, evaluate_predictions(predictions, "supportive", baseline=0.5), output)
    return predictions


def attendance_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the attendee count for each upcoming shift."""
    train, test = _split_at_cutoff(
        Sources.from_folder(spark, data_dir).shifts, "starts_at", NOW
    )
    model = AttendanceModel.fit(train)
    predictions = model.predict(test)
    _store(model, evaluate_forecast(predictions), output)
    return predictions.drop("baseline")


def _split_at_cutoff(
    rows: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(column) < wall_clock(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def _store(
    model: acceptance.AcceptanceModel | SupportModel | AttendanceModel,
    metrics_df: DataFrame,
    output: str | None,
) -> None:
    spark = metrics_df.sparkSession
    output = resolve_output_folder(spark, output)
    _, metrics_row = run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: StoredTable(spark, f"{output}/quality").write(metrics_df).first(),
    )
    log.info("%s: %s", type(model).__name__, metrics_row.asDict())
