"""Streaming clinical alerts, retracted when a correction invalidates them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, get, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardflow.analytics.journeys import is_readmission
from wardflow.functions.measures import OVERSTAY_HOURS, is_admitted
from wardflow.functions.times import HOUR, day_of, timestamp_literal, utc_now
from wardflow.operators.joins import join_salted
from wardflow.operators.ordering import SlicedWindow, lag_struct
from wardflow.plans.events import STAY_KEY, latest_stay_reports
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed
from wardflow.sources.table_folder import TableFolder, partition_by_day
from wardflow.streaming.patient_state import split_known_days, with_known_days
from wardflow.streaming.runner import start_table_update_stream, upsert

OVERSTAY_ALERTS = "overstay_alerts"
PENDING_STAYS = "pending_stays"
READMISSION_ALERTS = "readmission_alerts"
KNOWN_STAYS = "known_stays"

EARLY_READMISSION_WINDOW = timedelta(hours=72)


def start_overstay_alerts(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Maintain ``OVERSTAY_ALERTS``: stays that were not discharged within the overstay limit.

    Stays that may still exceed the limit are held in ``PENDING_STAYS`` until ``now``, by default
    the wall-clock time, passes their ``due_time``. A heartbeat forces a micro-batch on every
    trigger, so alerts fire even when the feed is idle.
    """
    due_time = col("due_time")
    discharge_time = col("discharge_time")
    exceeds_limit = discharge_time.isNull() | (discharge_time > due_time)

    def process_batch(updates: DataFrame, tables: TableFolder) -> None:
        updates = checkpointed(updates)
        pending = tables.read(PENDING_STAYS, updates.schema).join(
            updates, STAY_KEY, "left_anti"
        )
        is_due = due_time < timestamp_literal(now or utc_now())
        candidates = updates.unionByName(pending)
        by_day = partition_by_day("admission_time")
        upsert(
            candidates.filter(is_due),
            tables,
            OVERSTAY_ALERTS,
            STAY_KEY,
            by_day,
            keep=exceeds_limit,
        )
        tables.replace(PENDING_STAYS, candidates.filter(~is_due & exceeds_limit))

    latest_stays = latest_stay_reports(_with_heartbeat(events), *WARD_KEY).withColumn(
        "due_time", col("admission_time") + OVERSTAY_HOURS * HOUR
    )
    return start_table_update_stream(
        latest_stays, process_batch, folder, checkpoint, every
    )


def read_overstay_alerts(tables: TableFolder, now: datetime) -> DataFrame:
    """Read the active alerts with each patient's ``status`` as of ``now``."""
    status = (
        when(col("discharge_time").isNull(), "no_discharge")
        .when(is_admitted(now), "admitted")
        .otherwise("discharged")
    )
    alerts = tables.read(OVERSTAY_ALERTS)
    return alerts.select(
        *STAY_KEY, "due_time", *WARD_KEY, "discharge_time", status.alias("status")
    )


def start_readmission_alerts(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    within: timedelta = EARLY_READMISSION_WINDOW,
) -> StreamingQuery:
    """Maintain ``READMISSION_ALERTS``: stays that began soon after the patient's last discharge.

    A late-arriving or corrected stay changes the predecessor of the next stay. The state store
    tracks each patient's admission dates, so a batch reads only the ``KNOWN_STAYS`` partitions
    for its own dates and the adjacent admission dates, however long a patient's history is.
    """

    def process_batch(batch: DataFrame, tables: TableFolder) -> None:
        events, known_days = split_known_days(batch)
        incoming = checkpointed(latest_stay_reports(events, *WARD_KEY))
        by_day = partition_by_day("admission_time")
        partitions = by_day.parts_of(incoming)
        existing = tables.read_parts(KNOWN_STAYS, by_day, partitions, incoming.schema)
        merged = latest_stay_reports(existing.unionByName(incoming), *WARD_KEY)
        tables.replace_parts(KNOWN_STAYS, by_day, partitions, by_day.gather(merged))

        days_to_read = checkpointed(
            _get_affected_and_adjacent_days(incoming, known_days)
        )
        existing = tables.read_parts(
            KNOWN_STAYS,
            by_day,
            partition_by_day("day").parts_of(days_to_read),
            incoming.schema,
        )
        existing = existing.withColumn("day", day_of("admission_time"))
        relevant_stays = checkpointed(
            join_salted(existing, days_to_read, ["patient_id", "day"], "admission_time")
        )
        candidates = (
            SlicedWindow(relevant_stays, ["patient_id"], ["admission_time"])
            .scan(relevant_stays, before=lag_struct("discharge_time", "hospital_id"))
            .filter("is_affected")
            .select(
                *STAY_KEY,
                *WARD_KEY,
                col("before.discharge_time").alias("previous_discharge_time"),
                col("before.hospital_id").alias("previous_hospital_id"),
            )
        )
        is_readmitted = is_readmission(
            col("previous_discharge_time"), col("admission_time"), within
        )
        upsert(
            candidates, tables, READMISSION_ALERTS, STAY_KEY, by_day, keep=is_readmitted
        )

    return start_table_update_stream(
        with_known_days(events), process_batch, folder, checkpoint, every
    )


def _with_heartbeat(events: DataFrame) -> DataFrame:
    """Add one all-null heartbeat row to the stream on every trigger."""
    heartbeats = events.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = heartbeats.options(rowsPerBatch=1, numPartitions=1).load()
    return events.unionByName(heartbeats.select(), allowMissingColumns=True)


def _get_affected_and_adjacent_days(
    incoming: DataFrame, known_days: DataFrame
) -> DataFrame:
    """Return each patient's incoming admission dates, plus the previous and next known dates.

    Stays on the previous date are needed only as predecessors, so it is not marked ``is_affected``.
    """
    day_index = array_position("known_days", col("day")) - 1 + col("step")
    return (
        incoming.select("patient_id", day_of("admission_time").alias("day"))
        .distinct()
        .join(known_days, "patient_id")
        .withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("patient_id", get("known_days", day_index.cast("int")).alias("day"))
        .agg(F.max(col("step") >= 0).alias("is_affected"))
    )
