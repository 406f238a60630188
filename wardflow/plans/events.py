"""Views of the silver events: latest admissions, stays, and deduplicated or forward-filled events.

An *event* is one report from a hospital. A *stay* is keyed by patient and admission time; it is
often reported several times, and its latest report takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, struct, when

from wardflow.functions.measures import has_patient
from wardflow.functions.times import day_of
from wardflow.operators.latest import earliest_by, latest_by
from wardflow.operators.ordering import SlicedWindow, max_before
from wardflow.schemas import ADMISSION

STAY_KEY = ["patient_id", "admission_time"]

# STAY_KEY reordered for grouping: timestamps sort much faster than ids, many of which are the
# same placeholder.
_TIME_FIRST_STAY_KEY = ["admission_time", "patient_id"]

# Events are ordered by admission time; for the same admission, the later report is newer.
RECENCY_ORDER = ["admission_time", "event_id"]


def latest_admissions(events: DataFrame, *columns: str) -> DataFrame:
    """Return each patient's latest event with ``columns`` (default: all admission fields).

    Events without a patient id are treated as a single patient.
    """
    required_columns = dict.fromkeys(
        ["patient_id", "event_id", *(columns or ADMISSION.names), *RECENCY_ORDER]
    )
    return latest_by(events.select(*required_columns), ["patient_id"], RECENCY_ORDER)


def latest_admissions_per_night(events: DataFrame, *columns: str) -> DataFrame:
    """Return each patient's latest event as of each ``night``.

    A ``night`` is the midnight after a day on which events were ingested for the patient. Events
    are pre-aggregated to one per patient and night, so a patient's window partition holds no more
    rows than there are nights.
    """
    night = date_add(day_of("ingested_at"), 1).cast("timestamp_ntz")
    return (
        events.filter(has_patient())
        .groupBy("patient_id", night.alias("night"))
        .agg(F.max(struct(*RECENCY_ORDER, *columns)).alias("newest"))
        .withColumn("newest", F.max("newest").over(patient_night_window()))
        .select("patient_id", "night", "newest.*")
    )


def patient_night_window() -> WindowSpec:
    """Return the per-patient window over the output of ``latest_admissions_per_night``."""
    return Window.partitionBy("patient_id").orderBy("night")


def latest_stay_reports(
    events: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return each stay's latest report: key, ``event_id``, ``discharge_time`` and ``columns``."""
    reports = _select_stay_reports(events, *columns, "discharge_time")
    return latest_by(reports, _TIME_FIRST_STAY_KEY, ["event_id"], **aggregates)


def first_stay_reports(events: DataFrame, *columns: str) -> DataFrame:
    """Return each stay's first ingested report, with its key, ``ingested_at`` and ``columns``."""
    reports = _select_stay_reports(events, "ingested_at", *columns)
    return earliest_by(reports, _TIME_FIRST_STAY_KEY, ["ingested_at", "event_id"])


def has_positive_duration() -> Column:
    """Check whether the actual or planned discharge is after the admission."""
    return col("discharge_time") > col("admission_time")


def stays_with_duration(events: DataFrame, *columns: str) -> DataFrame:
    """Return the stays whose latest report has a positive duration."""
    return latest_stay_reports(events, *columns).filter(has_positive_duration())


def build_patient_timelines(
    events: DataFrame, *columns: str, **aggregates: Column
) -> tuple[SlicedWindow, DataFrame]:
    """Return a window over each patient's stays, and the latest stay reports to scan with it.

    Deduplicating reports into stays and scanning them share one shuffle and one sort. A separate
    deduplication step only pays off when a single stay has too many reports for one task.
    """
    window = SlicedWindow(events, ["patient_id"], ["admission_time"])
    if window.has_crowded_position:
        return window, latest_stay_reports(events, *columns, **aggregates)
    reports = window.spread(_select_stay_reports(events, *columns, "discharge_time"))
    stay_key = [*window.slice_keys, "admission_time"]
    return window, latest_by(reports, stay_key, ["event_id"], **aggregates)


def deduplicate_reports(events: DataFrame) -> DataFrame:
    """Return each distinct report with its first event id, first ingestion time and copy count."""
    return (
        events.groupBy(*ADMISSION.names)
        .agg(
            F.min("event_id").alias("event_id"),
            F.min("ingested_at").alias("first_ingested_at"),
            count("*").alias("copies"),
        )
        .select("event_id", *ADMISSION.names, "first_ingested_at", "copies")
    )


def fill_missing_values(events: DataFrame, *columns: str) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the patient's last reported value.

    Adds a ``<column>_filled`` flag per column. Events without a patient id are left unchanged.
    """
    last_known_scans = {
        f"_known_{name}": max_before(
            when(has_patient() & col(name).isNotNull(), struct("event_id", name))
        )
        for name in columns
    }
    last_known = {name: col(f"_known_{name}")[name] for name in columns}
    flags = {
        f"{name}_filled": col(name).isNull() & last_known[name].isNotNull()
        for name in columns
    }
    return (
        SlicedWindow(events, ["patient_id"], ["event_id"])
        .scan(events, **last_known_scans)
        .withColumns(
            {name: coalesce(name, last_known[name]) for name in columns} | flags
        )
        .select(*events.columns, *flags)
    )


def _select_stay_reports(events: DataFrame, *columns: str) -> DataFrame:
    return events.filter(has_patient()).select(*STAY_KEY, "event_id", *columns)
