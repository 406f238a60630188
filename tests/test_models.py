"""Test that models beat simple baselines on held-out data and have no target leakage."""

import json
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    NOW,
    assert_fixed_columns,
    assert_same_rows,
    timestamp_at,
    make_event,
    make_df,
    run_sql,
)
from wardflow.analytics import arrivals
from wardflow.functions.times import DAY, timestamp_literal
from wardflow.models import (
    ages,
    anomalies,
    forecast,
    nowcast,
    regression,
    segments,
    stay_outcomes,
)
from wardflow.queries import QUERIES, dataset
from wardflow.schemas import BRONZE_EVENTS, PAYLOAD_COLUMN
from wardflow.scratch import checkpointed

# Prediction columns of each model, with the SQL condition that each must satisfy.
PREDICTION_RANGES = {
    "stay_length_model": {"predicted_hours": "BETWEEN 0 AND 10000"},
    "overstay_risk_model": {"risk": "BETWEEN 0 AND 1"},
    "readmission_risk_model": {"risk": "BETWEEN 0 AND 1"},
    "admission_forecast": {"forecast_admissions": "BETWEEN 0 AND 10000"},
    "age_imputation_model": {
        "estimated_age": "BETWEEN 1 AND 100",
        "repaired_age": "= coalesce(valid_age, floor(estimated_age + 0.5))",
    },
    "patient_segments": {"segment": "BETWEEN 0 AND 4"},
    "stay_anomaly_scores": {
        "anomaly_score": "BETWEEN 0 AND 100",
        "main_reason": "IN ('age', 'length', 'timing') OR anomaly_score = 0",
    },
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized_dir(request, data_root) -> str:
    return str(data_root / request.param)


def join_query_predictions(
    spark, name: str, data_dir: str, sql: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return all rows of ``sql`` and their inner join with the named query's predictions."""
    rows = run_sql(data_dir, sql).to_pandas()
    return rows, rows.merge(
        QUERIES[name](spark, data_dir).toArrow().to_pandas(), on="event_id"
    )


def predict_department_baseline(
    training: pd.DataFrame, scored: pd.DataFrame, column: str, agg_func: str
) -> pd.Series:
    department_stats = training.groupby("department", dropna=False)[column].agg(
        agg_func
    )
    return (
        scored["department"]
        .map(department_stats)
        .fillna(training[column].agg(agg_func))
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("name", PREDICTION_RANGES)
def test_every_row_has_prediction_in_valid_range(spark, data_dir, name):
    result = checkpointed(QUERIES[name](spark, data_dir))
    assert_fixed_columns(result, data_dir, name, *PREDICTION_RANGES[name])
    for column, condition in PREDICTION_RANGES[name].items():
        assert result.where(f"({column} {condition}) IS NOT TRUE").isEmpty()


def test_stay_length_model_beats_department_median(spark, sized_dir):
    stays, scored = join_query_predictions(
        spark, "stay_length_model", sized_dir, "$timed_stays"
    )
    training = stays[stays.discharge_time < "2024-01-01"]
    baseline = predict_department_baseline(training, scored, "stay_hours", "median")
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae < 0.95 * (baseline - scored.actual_hours).abs().mean()


def test_overstay_risk_beats_department_rate(spark, sized_dir):
    sql = "SELECT *, (stay_hours > 50)::INT AS overstayed FROM $timed_stays"
    stays, scored = join_query_predictions(spark, "overstay_risk_model", sized_dir, sql)
    training = stays[stays.discharge_time < "2024-01-01"]
    baseline = predict_department_baseline(training, scored, "overstayed", "mean")
    brier_score = ((scored.risk - scored.overstayed) ** 2).mean()
    assert brier_score < 0.95 * ((baseline - scored.overstayed) ** 2).mean()


def test_readmission_risk_beats_department_rate(spark, sized_dir):
    stays, scored = join_query_predictions(
        spark, "readmission_risk_model", sized_dir, "$discharges"
    )
    baseline = predict_department_baseline(
        stays[stays.discharge_time < "2023-12-01"], scored, "returned", "mean"
    )
    labels = scored.returned
    assert ((scored.risk - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()
    assert compute_roc_auc(labels, scored.risk) > compute_roc_auc(labels, baseline)


@pytest.mark.parametrize("feed_start", [datetime(2020, 1, 1), datetime(2023, 12, 11)])
def test_forecast_beats_recent_mean(spark, data_root, feed_start):
    data_dir = str(data_root / "sf0.1")
    baseline_sql = """
        SELECT department,
            count_if(admission_time::DATE BETWEEN '2023-12-18' AND '2024-01-14')::INT / 28 AS rate
        FROM $stays GROUP BY ALL
    """
    events = dataset.events(spark, data_dir).where(
        col("admission_time") >= timestamp_literal(feed_start)
    )
    result = (
        forecast.forecast_admissions(events, date(2024, 1, 15)).toArrow().to_pandas()
    )
    result = result.merge(run_sql(data_dir, baseline_sql).to_pandas(), on="department")
    error = (result.forecast_admissions - result.actual_admissions).abs().sum()
    assert error < 0.8 * (result.rate - result.actual_admissions).abs().sum()


def test_forecast_is_constant_for_short_constant_history(spark):
    rows = [make_event(n, f"p{n}", 8 * n) for n in range(30)]
    result = forecast.forecast_admissions(make_df(spark, rows), date(2024, 1, 11))
    assert_same_rows(result.select("forecast_admissions"), [(3.0,)] * 14)


def test_regression_fits_high_cardinality_feature(spark):
    examples = spark.range(250_000).selectExpr(
        "id % 5000 AS value", "id % 2 = 0 AS label"
    )
    predict_mean = regression.fit_mean(examples, ["value"], prior=0.5)
    for predict in (predict_mean, regression.fit_probability(examples, ["value"])):
        assert (
            predict(examples.distinct())
            .where("abs(prediction - int(label)) > 0.2")
            .isEmpty()
        )


def test_nowcast_beats_initially_reported_counts(spark, data_root):
    events = dataset.events(spark, str(data_root / "sf0.1"))
    estimates = (
        nowcast.nowcast_admissions(events, date(2024, 1, 8)).toArrow().to_pandas()
    )
    final_counts = (
        arrivals.count_daily_admissions(events, "hospital_id").toArrow().to_pandas()
    )
    daily_totals = estimates.groupby("admission_date").sum()
    admissions = final_counts.groupby("admission_date").admissions.sum()[
        daily_totals.index
    ]
    error = (daily_totals.estimated_admissions - admissions).abs().sum()
    assert error < 0.6 * (daily_totals.reported_admissions - admissions).abs().sum()


def test_age_imputation_beats_median(spark, sized_dir):
    sql = (
        "SELECT event_id, ingested_at >= '2024-01-22' AS is_held_out FROM bronze_events"
    )
    scored = join_query_predictions(spark, "age_imputation_model", sized_dir, sql)[
        1
    ].dropna()
    median = scored.valid_age[~scored.is_held_out].median()
    held_out = scored[scored.is_held_out]
    mae = (held_out.estimated_age - held_out.valid_age).abs().mean()
    assert mae < 0.7 * (median - held_out.valid_age).abs().mean()


def test_segments_are_compact_and_match_nearest_centroid(spark, sized_dir):
    result = QUERIES["patient_segments"](spark, sized_dir).toArrow().to_pandas()
    points = np.c_[
        result.mean_age, np.log(result.stay_count), np.log1p(result.mean_hours)
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_stay_length_model_has_no_target_leakage(spark, standard_dir):
    events = dataset.events(spark, standard_dir)
    cutoff = datetime(2024, 1, 1)
    admission = col("admission_time")
    discharge = col("discharge_time")
    is_scored = (admission >= timestamp_literal(cutoff)) & (discharge > admission)
    delayed_discharge = when(is_scored, discharge + DAY).otherwise(discharge)
    extended_stays = events.withColumn("discharge_time", delayed_discharge)
    original_predictions, extended_predictions = (
        stay_outcomes.predict_length(df, cutoff)
        .orderBy("event_id")
        .toArrow()["predicted_hours"]
        for df in (events, extended_stays)
    )
    np.testing.assert_allclose(original_predictions, extended_predictions, rtol=1e-6)


def test_forecast_does_not_depend_on_future_stays(spark, standard_dir):
    events = dataset.events(spark, standard_dir)
    history = events.where(
        col("admission_time") < timestamp_literal(datetime(2024, 1, 15))
    )
    full_data_forecast, history_only_forecast = (
        forecast.forecast_admissions(df, date(2024, 1, 15)).drop("actual_admissions")
        for df in (events, history)
    )
    assert_same_rows(full_data_forecast, history_only_forecast)


def test_age_imputation_has_no_target_leakage(spark):
    def estimate_first_row_age(reported_age: int) -> float:
        # Synthetic records: two for one patient and one for another.
        records = [("a", reported_age), ("a", 70), ("b", 20)]
        payloads = [
            json.dumps({"patient_id": patient_id, "age": age})
            for patient_id, age in records
        ]
        rows = [
            {"event_id": n, "ingested_at": timestamp_at(0), PAYLOAD_COLUMN: payload}
            for n, payload in enumerate(payloads)
        ]
        result = ages.impute_ages(make_df(spark, rows, BRONZE_EVENTS), cutoff=NOW)
        return result.where("event_id = 0").first().estimated_age

    assert (
        estimate_first_row_age(5)
        == estimate_first_row_age(95)
        == estimate_first_row_age(140)
        == 70
    )


@pytest.mark.parametrize(
    "predict", [stay_outcomes.predict_length, stay_outcomes.predict_overstay]
)
def test_scores_stay_without_training_data(spark, predict):
    event_with_nulls = make_event(
        1, "a", 5, 9, department=None, hospital_id=None, age=None, gender=None
    )
    (row,) = predict(
        make_df(spark, [event_with_nulls]), cutoff=timestamp_at(0)
    ).collect()
    assert 0 < row[-1] < 100


def test_identical_patients_share_a_segment(spark):
    identical_patients = make_df(
        spark, [make_event(n, f"p{n}", 0, 7) for n in range(3)]
    )
    assert (
        len(
            {
                row.segment
                for row in segments.segment_patients(identical_patients).collect()
            }
        )
        == 1
    )


def test_injected_anomalies_score_high_with_expected_reason(spark, data_root):
    # Synthetic stays whose individual values would pass the static validation rules.
    outliers = [
        make_event(-1, "x", 10, 28, department="Pediatrics", age=97),
        make_event(-2, "y", 10, 700, department="Emergency"),
    ]
    events = dataset.events(spark, str(data_root / "sf0.1")).unionByName(
        make_df(spark, outliers)
    )
    scores = anomalies.score_stays(events).toArrow().to_pandas().set_index("event_id")
    assert list(scores.main_reason[[-1, -2]]) == ["age", "length"]
    assert (scores.anomaly_score[[-1, -2]] > scores.anomaly_score.quantile(0.99)).all()
