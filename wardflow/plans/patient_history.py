"""Rebuild the SCD Type 2 patient history from events, audit it and repair it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lag, lead, row_number, when

from wardflow.functions.measures import has_patient, tracked_attributes
from wardflow.operators.ordering import (
    SlicedWindow,
    lead_struct,
    lag_struct,
    count_before,
)
from wardflow.plans.events import (
    latest_admissions_per_night,
    patient_night_window,
    build_patient_timelines,
)
from wardflow.schemas import DIM_PATIENT


def build_event_time_history(events: DataFrame) -> DataFrame:
    """Build all patient versions, each effective from the admission that introduced it."""
    window, stays = build_patient_timelines(events, "gender", "age")
    with_previous = window.scan(
        stays, before=lag_struct(tracked_attributes().alias("attributes"))
    )
    changes = with_previous.filter(
        ~tracked_attributes().eqNullSafe(col("before.attributes"))
    )
    versions = window.scan(
        changes, earlier=count_before(), after=lead_struct("admission_time")
    )
    return _build_version_rows(
        versions, col("earlier") + 1, col("admission_time"), col("after.admission_time")
    )


def build_nightly_load_history(events: DataFrame) -> DataFrame:
    """Build the versions that a load at every midnight would have produced, in a single pass."""
    window = patient_night_window()
    changes = (
        latest_admissions_per_night(events, "gender", "age")
        .withColumn("before", lag(tracked_attributes()).over(window))
        .filter(~tracked_attributes().eqNullSafe(col("before")))
    )
    return _build_version_rows(
        changes, row_number().over(window), col("night"), lead("night").over(window)
    )


def find_scd2_violations(dimension: DataFrame) -> DataFrame:
    """Return one row per version and violation: gap, overlap, empty, wrong_flag or no_change."""
    versions = _version_ordering(dimension).scan(
        dimension.filter(has_patient()),
        before=lag_struct(tracked_attributes().alias("attributes")),
        after=lead_struct("effective_from"),
    )
    end = col("effective_to")
    next_start = col("after.effective_from")
    rules = {
        "gap": end < next_start,
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "empty": end <= col("effective_from"),
        "wrong_flag": col("is_current") != end.isNull(),
        "no_change": tracked_attributes() == col("before.attributes"),
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return versions.select(
        "surrogate_key", explode(violations).alias("defect"), "patient_id"
    ).filter(col("defect").isNotNull())


def repair_scd2_intervals(dimension: DataFrame) -> DataFrame:
    """Close each version at the start of the next, and mark only the latest as current.

    All rows and keys are preserved because facts may reference them. A version that starts at the
    same time as its successor gets an empty interval, so no point-in-time lookup matches it.
    """
    next_start = col("after.effective_from")
    repaired = (
        _version_ordering(dimension)
        .scan(dimension.filter(has_patient()), after=lead_struct("effective_from"))
        .withColumns({"effective_to": next_start, "is_current": next_start.isNull()})
    )
    return repaired.select(*DIM_PATIENT.names).unionByName(
        dimension.filter(~has_patient())
    )


def _version_ordering(dimension: DataFrame) -> SlicedWindow:
    return SlicedWindow(dimension, ["patient_id"], ["effective_from", "surrogate_key"])


def _build_version_rows(
    changes: DataFrame, version_number: Column, start: Column, end: Column
) -> DataFrame:
    return changes.select(
        "patient_id",
        version_number.cast("int").alias("version_number"),
        "gender",
        "age",
        start.alias("effective_from"),
        end.alias("effective_to"),
        end.isNull().alias("is_current"),
    )
