"""Discharge analytics: survival curves, forecasts and the accuracy of planned discharge times."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    least,
    min_by,
    product,
    when,
)

from wardflow.functions.measures import is_admitted
from wardflow.functions.times import (
    HOUR,
    elapsed,
    microseconds_to_units,
    timestamp_literal,
)
from wardflow.operators.joins import join_null_safe
from wardflow.plans.events import has_positive_duration, latest_stay_reports
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

FORECAST_HORIZON_HOURS = 24


def estimate_survival_curve(events_df: DataFrame, now: datetime) -> DataFrame:
    """Estimate the fraction of patients staying beyond each completed hour, per department.

    Uses the Kaplan-Meier estimator. Ongoing stays are right-censored at ``now``, so the curve
    neither relies on planned discharges nor is biased towards short, completed stays.
    ``chance_of_leaving`` is the discharge probability within the next ``FORECAST_HORIZON_HOURS``.
    ``without_discharge`` counts ongoing stays with no planned discharge time; at long durations
    these are mostly unreported discharges.
    """
    return _compute_kaplan_meier(_count_stays_by_duration(events_df, now))


def forecast_discharges(events_df: DataFrame, now: datetime) -> DataFrame:
    """Return each ward's census with its planned and expected discharges in the next 24 hours.

    Expected discharges are conditional on each patient's length of stay so far. A ward that plans
    far more discharges than expected is probably overestimating its bed availability.
    """
    duration_counts_df = checkpointed(_count_stays_by_duration(events_df, now))
    probabilities_df = _compute_kaplan_meier(duration_counts_df).select(
        "department", "stay_hour", "chance_of_leaving"
    )
    return (
        join_null_safe(
            duration_counts_df.filter(col("present") > 0),
            probabilities_df,
            ["department", "stay_hour"],
        )
        .groupBy(*WARD_KEY)
        .agg(
            F.sum("present").alias("patients_present"),
            F.sum("without_discharge").alias("without_discharge"),
            F.sum("planned").alias("planned_discharges"),
            F.sum(col("present") * col("chance_of_leaving")).alias(
                "expected_discharges"
            ),
        )
    )


def compute_discharge_estimate_accuracy(events_df: DataFrame) -> DataFrame:
    """Measure how often and by how much each ward revised its first reported discharge time.

    Errors cover only revised stays and are positive when the patient stayed longer than estimated.
    """
    has_discharge = col("discharge_time").isNotNull()
    first_estimate = min_by("discharge_time", when(has_discharge, col("event_id")))
    error_micros = elapsed(col("announced"), col("discharge_time"))
    error_hours = when(error_micros != 0, microseconds_to_units(error_micros, HOUR))
    return (
        latest_stay_reports(events_df, *WARD_KEY, announced=first_estimate)
        .filter(has_discharge)
        .groupBy(*WARD_KEY)
        .agg(
            count("*").alias("stay_count"),
            count(error_hours).alias("revised_count"),
            avg(error_hours).alias("mean_error_hours"),
            avg(F.abs(error_hours)).alias("mean_absolute_error_hours"),
        )
    )


def _count_stays_by_duration(events_df: DataFrame, now: datetime) -> DataFrame:
    """Count stays by ward and duration in completed hours as of ``now``."""
    admission = col("admission_time")
    discharge = col("discharge_time")
    is_present = discharge.isNull() | is_admitted(now)
    is_planned = is_admitted(now) & (
        discharge <= timestamp_literal(now + FORECAST_HORIZON_HOURS * HOUR)
    )
    elapsed_hours = elapsed(admission, least(discharge, timestamp_literal(now)), HOUR)
    return (
        latest_stay_reports(events_df, *WARD_KEY)
        .filter(
            (admission <= timestamp_literal(now))
            & (discharge.isNull() | has_positive_duration())
        )
        .groupBy(*WARD_KEY, elapsed_hours.alias("stay_hour"))
        .agg(
            count_if(~is_present).alias("discharged"),
            count_if(is_present).alias("present"),
            count_if(discharge.isNull()).alias("without_discharge"),
            count_if(is_planned).alias("planned"),
        )
    )


def _compute_kaplan_meier(duration_counts_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each department.

    Each window partition has at most one row per hour of the department's longest stay.
    """
    department_window = Window.partitionBy("department")
    asc_window = department_window.orderBy("stay_hour")
    desc_window = department_window.orderBy(desc("stay_hour"))
    survival = product(1 - col("discharged") / col("at_risk"))
    return (
        duration_counts_df.groupBy("department", "stay_hour")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("discharged", "present", "without_discharge")
            ]
        )
        .withColumn(
            "at_risk", F.sum(col("discharged") + col("present")).over(desc_window)
        )
        .withColumns(
            {
                "share_remaining": survival.over(asc_window),
                "chance_of_leaving": 1
                - survival.over(asc_window.rangeBetween(0, FORECAST_HORIZON_HOURS - 1)),
            }
        )
    )
