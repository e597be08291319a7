"""Tests for model accuracy on holdout data, data leakage, and model persistence."""

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from muster import ListStore, Pull, PullSpec, Sources
from muster.jobs import models, pulls
from muster.jobs.sql.allocation import CANDIDATES
from muster.jobs.sql.models import INVITATIONS
from muster.models import acceptance
from muster.models.acceptance import AcceptanceModel
from muster.models.attendance import AttendanceModel
from muster.models.logistic import with_probability
from muster.models.support import SupportModel
from muster.sources.schemas import TABLE_SCHEMAS
from muster.storage.snapshots import StoredTable
from tests.support import (
    NOW,
    make_df,
    rows,
    make_shift,
    make_sources,
    sql_rows,
    make_allocation_tables,
)


def area_under_curve(labeled_scores):
    negatives = sorted(score for label, score in labeled_scores if not label)
    positive_ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in labeled_scores
        if label
    ]
    return mean(positive_ranks) / len(negatives)


def read_quality_metrics(spark, output_dir):
    return StoredTable(spark, f"{output_dir}/quality").read().first()


def test_acceptance_model_beats_constant_rate_baseline(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    predictions = rows(models.acceptance_model(spark, data_dir, str(tmp_path)))
    holdout_sql = f"""SELECT table_name, external_id, ak_event_id, accepted FROM ({INVITATIONS})
        WHERE texted_at >= '2020-02-20' ORDER BY ALL"""
    assert [row[:4] for row in predictions] == sql_rows(data_dir, holdout_sql)

    metrics = read_quality_metrics(spark, tmp_path)
    exact_auc = area_under_curve([row[3:] for row in predictions])
    assert metrics.auc == pytest.approx(exact_auc, abs=1e-3)
    assert metrics.auc > 0.65 and metrics.brier_score < metrics.baseline_brier_score
    assert metrics.mean_probability == pytest.approx(metrics.actual_rate, rel=0.15)

    schema = (
        "external_id string, distance double, mean_score double, category_name string,"
        "starts_at timestamp_ntz"
    )
    input_df = make_df(
        spark, schema, [("ak_1", 1.0, 1.0), ("ak_2", None, None), ("ak_3", 30.0, 5.0)]
    )
    scored_df = AcceptanceModel.load(spark, f"{tmp_path}/model").predict(input_df)
    likely, unknown, unlikely = (
        prob for _, prob in rows(scored_df, "external_id", "probability")
    )
    assert 1 > likely > unknown > unlikely > 0


def test_support_model_scores_known_and_unseen_contacts(spark, sample_dir, tmp_path):
    predictions = rows(models.support_model(spark, sample_dir, str(tmp_path)))
    holdout_sql = "SELECT DISTINCT contact_id FROM contacts WHERE contacted_at >= '2020-02-10' ORDER BY 1"
    assert [row[:1] for row in predictions] == sql_rows(sample_dir, holdout_sql)
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    assert (
        area_under_curve([row[1:] for row in predictions if row[1] is not None]) > 0.75
    )
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.mean_probability == pytest.approx(metrics.actual_rate, abs=0.03)

    unseen_df = make_df(
        spark, TABLE_SCHEMAS["contacts"], [{"contact_id": 1, "channel": "pigeon"}]
    )
    loaded_model = SupportModel.load(spark, f"{tmp_path}/model")
    assert 0 < loaded_model.predict(unseen_df).first().probability < 1


def test_attendance_model_beats_median_baseline(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    predictions = rows(models.attendance_forecast(spark, data_dir, str(tmp_path)))
    median_sql = (
        "SELECT median(attendee_count) FROM shifts WHERE starts_at < '2020-02-24 12:00'"
    )
    [(median,)] = sql_rows(data_dir, median_sql)
    labeled = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    mae = mean(abs(actual - predicted) for actual, predicted in labeled)
    assert mae < 0.6 * mean(abs(actual - median) for actual, _ in labeled)
    assert read_quality_metrics(spark, tmp_path).mean_error == pytest.approx(mae)

    loaded_model = AttendanceModel.load(spark, f"{tmp_path}/model")
    rescored_df = loaded_model.predict(
        Sources.from_folder(spark, data_dir).shifts
    ).drop("baseline")
    assert set(predictions) <= set(rows(rescored_df))


def test_attendance_model_falls_back_to_broader_segments(spark):
    past = [
        make_shift(shift_id, max_attendees=10, attendee_count=8)
        for shift_id in range(3)
    ]
    upcoming = [
        make_shift(1, max_attendees=100),
        make_shift(2, campaign_id=None, max_attendees=0),
    ]
    past, upcoming = (
        make_sources(spark, shifts=shifts).shifts for shifts in (past, upcoming)
    )
    assert rows(AttendanceModel.fit(past).predict(upcoming), "predicted") == [
        (8.0,),
        (80.0,),
    ]
    assert (
        rows(AttendanceModel.fit(past.limit(0)).predict(upcoming), "predicted")
        == [(0.0,)] * 2
    )


def test_future_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    overrides = {
        "shifts": "if(starts_at >= '2020-02-24 12:00', 77, attendee_count) AS attendee_count",
        "contacts": "if(contacted_at >= '2020-02-20', 5, support_int) AS support_int",
        "past_lists": """accepted <> coalesce(min(texted_at) FILTER (accepted IS NOT NULL)
            OVER (PARTITION BY table_name, external_id, ak_event_id) >= '2020-02-20', false)
            AS accepted""",
    }
    for table in TABLE_SCHEMAS:
        columns = f"* REPLACE ({overrides[table]})" if table in overrides else "*"
        sql_rows(
            odd_dir,
            f"COPY (SELECT {columns} FROM {table}) TO '{tmp_path}/{table}.parquet'",
        )

    label_cols = ("accepted", "supportive", "attendee_count")
    for job in (
        models.acceptance_model,
        models.support_model,
        models.attendance_forecast,
    ):
        before_df, after_df = (
            job(spark, data_dir) for data_dir in (odd_dir, str(tmp_path))
        )
        assert rows(before_df) != rows(after_df)
        assert rows(before_df.drop(*label_cols)) == rows(after_df.drop(*label_cols))


def test_learned_rates_fill_shifts_without_overfilling_them(
    spark, sample_dir, tmp_path
):
    list_df = pulls.pull_with_learned_rates(spark, sample_dir, str(tmp_path))
    invited = {
        person: int(event)
        for person, event in rows(list_df, "external_id", "ak_event_id")
    }
    nearest_sql = (
        f"SELECT external_id, event_id FROM ({CANDIDATES}) WHERE proximity_rank <= 5"
    )
    assert len(invited) == list_df.count() and invited.items() <= set(
        sql_rows(sample_dir, nearest_sql)
    )

    store = ListStore(spark, str(tmp_path))
    turnout = (
        store.report(*store.names(), "expected_turnout")
        .read()
        .filter("texts > 0")
        .collect()
    )
    assert all(row.expected_rsvps < row.open_places + 1 for row in turnout)
    filled = [row for row in turnout if row.expected_rsvps >= row.open_places]
    assert (
        0
        < sum(row.texts for row in filled)
        < 100 * sum(row.open_places for row in filled)
    )


def test_pull_scores_identical_feature_rows_once(spark, tmp_path, monkeypatch):
    schema = "category_name string, starts_at timestamp_ntz, distance double, mean_score double"
    texts = [("phone-bank", NOW, miles, None, miles < 5) for miles in (1.0, 9.0, 20.0)]
    train_df = make_df(
        spark, f"{schema}, accepted boolean", [*texts, (None, None, None, 2.0, False)]
    )
    model = AcceptanceModel.fit(train_df)
    scored_row_counts = []

    def with_probability_spy(regression, df):
        scored_row_counts.append(df.count())
        return with_probability(regression, df)

    monkeypatch.setattr(acceptance, "with_probability", with_probability_spy)
    sources = make_sources(
        spark,
        **make_allocation_tables({n: {1: 1 + n % 2 * 8} for n in range(40)}, {1: 99}),
    )
    allocator = acceptance.LearnedRateAllocator(model, sources.contacts, NOW)
    store = ListStore(spark, str(tmp_path))
    assert (
        Pull(
            sources, store, PullSpec("list", NOW), allocator=allocator
        ).assignment.count()
        == 40
    )
    assert scored_row_counts == [2]
    expected_df = model.predict(train_df)
    assert rows(model.predict_stored(train_df), *expected_df.columns) == rows(
        expected_df
    )
