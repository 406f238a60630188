"""Queries that run a streaming job over a table to completion and return its output."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from wardflow.plans.star import FACTS, Star
from wardflow.queries.dataset import AS_OF, events, load_star, read_stream
from wardflow.scratch import new_scratch_path
from wardflow.sources.table_folder import TableFolder
from wardflow.streaming import alerts, dashboard, feed_health, ingest, late_events


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze stream by payload."""
    root = new_scratch_path(spark, "unique")
    bronze_stream = read_stream(spark, data_dir, "bronze_events")
    ingest.start_deduplication(
        bronze_stream, f"{root}/payloads", f"{root}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/payloads")


def stream_dimension_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming event with surrogate keys from the stored dimensions."""
    root = new_scratch_path(spark, "keyed")
    event_stream = read_stream(spark, data_dir, "patient_events")
    ingest.start_key_lookup(
        event_stream,
        load_star(spark, data_dir),
        f"{root}/events",
        f"{root}/checkpoint",
        like=events(spark, data_dir),
    ).awaitTermination()
    return spark.read.parquet(f"{root}/events")


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events more than 72 hours behind their hospital's feed to the late events table."""
    tables = _run_to_end(spark, data_dir, late_events.start_late_routing)
    late_df = tables.read(late_events.LATE_EVENTS)
    time_columns = ["admission_time", "newest_admission"]
    return late_df.select("event_id", "patient_id", "hospital_id", *time_columns)


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the silver stream into an empty star schema and return facts joined to dimensions."""
    tables = _run_to_end(spark, data_dir, dashboard.start_star_upserts, now=now)
    star = Star(tables.read)
    facts = tables.read(FACTS).drop("patient_id")
    return star.with_ward(star.with_patient(facts), "left").select(
        "patient_id",
        "patient_sk",
        "department_sk",
        "event_id",
        coalesce("gender", lit("NA")).alias("gender"),
        "age",
        "department",
        "hospital_id",
        "admission_time",
        "discharge_time",
        "bed_id",
        "length_of_stay_hours",
        "is_currently_admitted",
    )


def stream_kpi_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Update the KPIs by department and gender as newer admissions arrive."""
    tables = _run_to_end(spark, data_dir, dashboard.start_department_figures, now=now)
    count_columns = ["patient_count", "admitted_count", "overstay_count"]
    department_kpis = tables.read(dashboard.DEPARTMENT_FIGURES)
    return department_kpis.select(
        "department", "gender", *count_columns, "avg_treatment_duration"
    )


def stream_sliding_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per ward in 24-hour windows sliding every 6 hours, including late events."""
    return _run_to_end(spark, data_dir, dashboard.start_ward_inflow).read(
        dashboard.WARD_INFLOW
    )


def stream_bed_board(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest occupant of each bed and whether the bed is still occupied."""
    return dashboard.read_bed_board(
        _run_to_end(spark, data_dir, dashboard.start_bed_board), now
    )


def stream_overstay_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return active alerts for stays that exceeded 50 hours without a discharge."""
    tables = _run_to_end(spark, data_dir, alerts.start_overstay_alerts, now=now)
    return alerts.read_overstay_alerts(tables, now)


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for patients readmitted within 72 hours of a discharge."""
    tables = _run_to_end(spark, data_dir, alerts.start_readmission_alerts)
    return tables.read(alerts.READMISSION_ALERTS)


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly data quality of the bronze stream, alerting on spikes in malformed payloads."""
    tables = _run_to_end(
        spark, data_dir, feed_health.start_quality_monitor, "bronze_events"
    )
    return tables.read(feed_health.HOURLY_QUALITY)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hospital's feed into sessions of continuous activity to reveal outages."""
    tables = _run_to_end(spark, data_dir, feed_health.start_feed_sessions)
    return tables.read(feed_health.FEED_SESSIONS)


def _run_to_end(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    source: str = "patient_events",
    **options: datetime,
) -> TableFolder:
    root = new_scratch_path(spark, "stream")
    source_stream = read_stream(spark, data_dir, source)
    start(
        source_stream, f"{root}/tables", f"{root}/checkpoint", **options
    ).awaitTermination()
    return TableFolder(spark, f"{root}/tables")
