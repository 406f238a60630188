"""Queries that ingest, parse, validate and profile events."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from wardflow.functions.times import WEEK
from wardflow.operators.align import align_to_schema
from wardflow.plans import feed_quality, recovery, silver, silver_table, spellings
from wardflow.plans.events import deduplicate_reports, fill_missing_values
from wardflow.queries.dataset import AS_OF, bronze, events, table, table_path
from wardflow.schemas import ADMISSION, BRONZE_EVENTS, BRONZE_MESSAGES, PAYLOAD_COLUMN
from wardflow.scratch import new_scratch_path
from wardflow.sources import topic
from wardflow.sources.table_folder import publish_table
from wardflow.streaming import ingest


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived broker messages into bronze as text and return the bronze table."""
    root = new_scratch_path(spark, "bronze")
    messages = topic.replay(spark, table_path(data_dir, "topic_messages"))
    ingest.start_bronze(
        messages, f"{root}/bronze", f"{root}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(BRONZE_MESSAGES).parquet(f"{root}/bronze")


def bronze_live_subscription(
    spark: SparkSession,
    data_dir: str,
    live_topic: str | None = None,
    connection: Mapping[str, str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Consume the topic with the long-running bronze stream and return the ingested rows.

    If ``live_topic`` is set, read from the broker configured by ``connection`` and block until
    the stream is stopped. Otherwise, replay the entire archive in the data directory. A later
    call with the same ``root`` resumes from the checkpoint.
    """
    root = root or new_scratch_path(spark, "subscription")
    if live_topic:
        messages = topic.subscribe(spark, live_topic, connection or {})
    else:
        messages = topic.replay(spark, table_path(data_dir, "topic_messages"))
    query = ingest.start_bronze(
        messages, f"{root}/bronze", f"{root}/checkpoint", "0 seconds"
    )
    try:
        if live_topic:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(BRONZE_MESSAGES).parquet(f"{root}/bronze")


def silver_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into typed columns without cleaning the values."""
    return silver.parse(bronze(spark, data_dir)).drop(PAYLOAD_COLUMN)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean all of bronze in one batch, with the same result as the stream."""
    return silver.clean(bronze(spark, data_dir))


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into typed, cleaned silver events and return the silver table."""
    root = new_scratch_path(spark, "silver")
    source_path = table_path(data_dir, "bronze_events")
    ingest.start_silver(
        spark,
        source_path,
        f"{root}/silver",
        f"{root}/checkpoint",
        bronze_schema=BRONZE_EVENTS,
    ).awaitTermination()
    return silver_table.read_silver(spark, f"{root}/silver")


def silver_validated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with validation and deduplication, and return the valid rows."""
    tables = silver_table.rebuild_validated(
        bronze(spark, data_dir), new_scratch_path(spark, "backfill")
    )
    return tables.read(silver_table.EVENTS).select("event_id", *ADMISSION.names)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads and return them with their rejection reasons."""
    tables = silver_table.split_quarantine(
        bronze(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return tables.read(silver_table.QUARANTINE)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events recoverable from truncated, wrapped and incorrectly typed payloads."""
    return recovery.recover_events(
        silver_table.judge_structure(bronze(spark, data_dir))
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries in silver and count how often each event was received."""
    return deduplicate_reports(events(spark, data_dir))


def missing_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing gender and age across each patient's events."""
    attributes = events(spark, data_dir).select(
        "event_id", "patient_id", "gender", "age"
    )
    return fill_missing_values(attributes, "gender", "age")


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed gender and department spelling to its canonical value."""
    return spellings.label_spellings(events(spark, data_dir))


def silver_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver events with standardised patient id, gender and department values."""
    standardised = spellings.standardise(events(spark, data_dir))
    return publish_table(
        standardised, new_scratch_path(spark, "standard"), silver_table.EVENTS
    )


def schema_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the partner events to the eight-column silver admission schema."""
    return align_to_schema(table(spark, data_dir, "partner_events"), ADMISSION)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, append the partner events with schema evolution, and return the result."""
    folder = new_scratch_path(spark, "evolution")
    silver_table.append_feed(events(spark, data_dir), folder)
    return silver_table.append_feed(table(spark, data_dir, "partner_events"), folder)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver by admission date and summarise each partition written."""
    compacted = silver_table.compact(
        events(spark, data_dir), new_scratch_path(spark, "compaction")
    )
    return compacted.groupBy("admission_date").agg(
        count("*").alias("row_count"),
        count_distinct("patient_id").alias("patient_count"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed payload fields and JSON types with the declared schema."""
    return feed_quality.find_schema_drift(bronze(spark, data_dir))


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule per ward, before cleaning."""
    return feed_quality.profile_rules(bronze(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost and redelivered messages per topic partition."""
    return feed_quality.audit_offsets(table(spark, data_dir, "topic_messages"))


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the admission reporting lag per hospital."""
    return feed_quality.profile_reporting_lag(events(spark, data_dir))


def retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and delay of report retries per hospital."""
    return feed_quality.profile_retries(events(spark, data_dir))


def feed_value_drift(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Measure value drift per hospital between the last week and earlier events."""
    return feed_quality.find_value_drift(events(spark, data_dir), since=now - WEEK)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty events per ward for manual review."""
    return feed_quality.sample_for_audit(events(spark, data_dir))
