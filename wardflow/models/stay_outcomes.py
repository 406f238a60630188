"""Per-stay predictions: length of stay, overstay and readmission.

Each job trains on stays that ended before ``cutoff`` and scores later ones. The output includes
the actual outcomes, so it also serves as a backtest.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    weekday,
    when,
)

from wardflow.analytics.journeys import READMISSION_WINDOW, is_readmission, is_transfer
from wardflow.functions.measures import OVERSTAY_HOURS, age_band, stay_hours
from wardflow.functions.times import day_of, timestamp_literal
from wardflow.models.regression import fit_mean, fit_probability
from wardflow.operators.ordering import lead_struct, lag_struct, count_before
from wardflow.plans.events import (
    has_positive_duration,
    build_patient_timelines,
    stays_with_duration,
)
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

DEFAULT_STAY_HOURS = 24


def predict_length(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the length of stays admitted at or after ``cutoff`` from admission-time features.

    The label is log-transformed, so effects are multiplicative and the prediction is a typical
    length that a few very long stays do not inflate.
    """
    train_df, test_df, features = _train_test_split(events, cutoff)
    labelled_df = train_df.withColumn("label", log1p("hours"))
    predict = fit_mean(labelled_df, features, prior=math.log1p(DEFAULT_STAY_HOURS))
    return predict(test_df).select(
        "event_id",
        col("hours").alias("actual_hours"),
        greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours"),
    )


def predict_overstay(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the overstay probability for each stay admitted at or after ``cutoff``."""
    train_df, test_df, features = _train_test_split(events, cutoff)
    is_overstay = col("hours") > OVERSTAY_HOURS
    predict = fit_probability(train_df.withColumn("label", is_overstay), features)
    return predict(test_df).select(
        "event_id", is_overstay.alias("is_overstay"), col("prediction").alias("risk")
    )


def predict_readmission(
    events: DataFrame, cutoff: datetime, now: datetime
) -> DataFrame:
    """Predict 30-day readmission risk for discharges from ``cutoff`` to 30 days before ``now``.

    Features come from the current and earlier stays; the next stay is used only for the label.
    """
    admission = col("admission_time")
    discharge = col("discharge_time")
    previous_discharge = col("stay_before.discharge_time")
    arrival_type = (
        when(admission < previous_discharge, "overlapping")
        .when(is_transfer(previous_discharge, admission), "transfer")
        .when(is_readmission(previous_discharge, admission), "return")
    )
    features = {
        "department": col("department"),
        "age_band": age_band(),
        "length_class": _log2_bucket(greatest(stay_hours(), lit(0))),
        "history_class": _log2_bucket(col("earlier_stays")),
        "arrival": arrival_type,
    }
    timelines, stays_df = build_patient_timelines(events, "department", "age")
    history_df = timelines.scan(
        stays_df,
        earlier_stays=count_before(),
        stay_before=lag_struct("discharge_time"),
        next_stay=lead_struct("admission_time"),
    )
    discharges_df = checkpointed(
        history_df.filter(
            has_positive_duration()
            & (discharge <= timestamp_literal(now - READMISSION_WINDOW))
        )
        .withColumns(features)
        .withColumn("label", is_readmission(discharge, col("next_stay.admission_time")))
        .select("event_id", "discharge_time", "label", *features)
    )
    predict = fit_probability(
        discharges_df.filter(discharge < timestamp_literal(cutoff)), list(features)
    )
    return predict(discharges_df.filter(discharge >= timestamp_literal(cutoff))).select(
        "event_id", col("label").alias("is_readmitted"), col("prediction").alias("risk")
    )


def _train_test_split(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return stays ended before ``cutoff``, stays admitted at or after it, and feature names."""
    features = {
        "department": col("department"),
        "hospital_id": col("hospital_id"),
        "weekday": weekday(day_of("admission_time")),
        "age_band": age_band(),
    }
    features_df = stays_with_duration(events, *WARD_KEY, "age").withColumns(
        {**features, "hours": stay_hours()}
    )
    # The admission filter is pushed down to the scan, so each event is aggregated in one split.
    is_before_cutoff = col("admission_time") < timestamp_literal(cutoff)
    train_df = features_df.filter(
        is_before_cutoff & (col("discharge_time") < timestamp_literal(cutoff))
    )
    return train_df, features_df.filter(~is_before_cutoff), list(features)


def _log2_bucket(value: Column) -> Column:
    return floor(log2(1 + value))
