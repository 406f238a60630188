"""Streaming jobs that monitor feed health: hourly payload quality and outages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.times import HOUR, truncate_time, time_bucket_index
from wardflow.plans import silver
from wardflow.plans.feed_quality import count_violations
from wardflow.sources.table_folder import TableFolder, partition_by_day
from wardflow.streaming.runner import start_table_update_stream, upsert

HOURLY_QUALITY = "hourly_quality"
FEED_SESSIONS = "feed_sessions"

ALERT_THRESHOLD_PERCENT = 10
SESSION_GAP = timedelta(hours=2)


def start_quality_monitor(
    bronze: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_QUALITY``, flagging hours whose parse failure rate is too high."""
    counts = (
        silver.parse(bronze, "age", "admission_time")
        .groupBy(truncate_time(col("ingested_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            *count_violations("unparseable", "age_over_100", "future_admission"),
        )
        .withColumn(
            "is_alert",
            100 * col("unparseable") > ALERT_THRESHOLD_PERCENT * col("event_count"),
        )
    )
    by_day = partition_by_day("hour_start")
    process_batch = partial(
        upsert, name=HOURLY_QUALITY, keys=["hour_start"], division=by_day
    )
    return start_table_update_stream(counts, process_batch, folder, checkpoint, every)


def start_feed_sessions(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain ``FEED_SESSIONS``: each hospital's activity sessions, including the open one.

    ``pause`` is the session gap. Events in the same time bucket of that length always share a
    session, so each batch is pre-aggregated to one interval per hospital and bucket. These are
    merged with the stored sessions, so a late-arriving event can still bridge two sessions.
    """

    def process_batch(batch: DataFrame, tables: TableFolder) -> None:
        event_intervals = batch.select(
            "hospital_id",
            col("ingested_at").alias("session_start"),
            col("ingested_at").alias("last_event_time"),
            lit(1).alias("event_count"),
        )
        intervals = _merge_intervals(
            event_intervals, time_bucket_index(col("session_start"), pause)
        )
        existing = tables.read(FEED_SESSIONS, intervals.schema)
        tables.replace(
            FEED_SESSIONS, _sessionize(intervals.unionByName(existing), pause)
        )

    return start_table_update_stream(events, process_batch, folder, checkpoint, every)


def _sessionize(intervals: DataFrame, pause: timedelta) -> DataFrame:
    window = Window.partitionBy("hospital_id").orderBy("session_start")
    previous_max_end = F.max("last_event_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "ends_silence", col("session_start") > previous_max_end + pause
    )
    return _merge_intervals(flagged, count_if("ends_silence").over(window))


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("merged", group_key)
        .groupBy("hospital_id", "merged")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_event_time").alias("last_event_time"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("merged")
    )
