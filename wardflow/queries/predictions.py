"""Queries that train models on earlier data and score the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics.journeys import READMISSION_WINDOW
from wardflow.functions.times import DAY, WEEK
from wardflow.models import ages, anomalies, forecast, nowcast, segments, stay_outcomes
from wardflow.queries.dataset import AS_OF, bronze, events


def stay_length_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return predicted and actual length of stay for admissions in the last four weeks."""
    return stay_outcomes.predict_length(events(spark, data_dir), cutoff=now - 4 * WEEK)


def overstay_risk_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Predict overstay risk for admissions in the last four weeks."""
    return stay_outcomes.predict_overstay(
        events(spark, data_dir), cutoff=now - 4 * WEEK
    )


def readmission_risk_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Predict 30-day readmission risk for the last month of discharges with complete follow-up."""
    cutoff = now - READMISSION_WINDOW - 29 * DAY
    return stay_outcomes.predict_readmission(events(spark, data_dir), cutoff, now)


def admission_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return daily admissions per department as forecast two weeks ago, alongside the actuals."""
    return forecast.forecast_admissions(
        events(spark, data_dir), (now - 2 * WEEK).date()
    )


def admission_nowcast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each hospital's admissions in the last two weeks, adjusted for reporting delay."""
    return nowcast.nowcast_admissions(events(spark, data_dir), now.date())


def age_imputation_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate ages for all parseable payloads, training on those more than a week old."""
    return ages.impute_ages(bronze(spark, data_dir), cutoff=now - WEEK)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by age, number of stays and length of stay."""
    return segments.segment_patients(events(spark, data_dir))


def stay_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stay for anomalies in patient age, timing and length within its department."""
    return anomalies.score_stays(events(spark, data_dir))
