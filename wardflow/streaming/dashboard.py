"""Streaming jobs that maintain the dashboard's star schema, KPIs, ward inflow and bed board.

For jobs that take ``now``, None means the wall-clock time of each micro-batch.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.measures import (
    OVERSTAY_HOURS,
    SECONDS_PER_HOUR,
    has_bed,
    has_patient,
    has_ward,
    is_admitted,
    stay_hours,
    stay_seconds,
)
from wardflow.functions.times import utc_now
from wardflow.operators.first_seen import deduplicate_stream
from wardflow.operators.joins import join_null_safe
from wardflow.operators.latest import latest_by
from wardflow.plans.events import RECENCY_ORDER, STAY_KEY
from wardflow.plans.gold import upsert_star
from wardflow.schemas import BED_KEY, WARD_KEY
from wardflow.scratch import checkpointed
from wardflow.sources.table_folder import PartitionSpec, TableFolder, partition_by_day
from wardflow.streaming.patient_state import (
    track_latest_admission_changes,
    split_known_days,
    with_known_days,
)
from wardflow.streaming.runner import (
    adaptive_execution,
    is_only_writer,
    start_table_update_stream,
    upsert,
)

DEPARTMENT_FIGURES = "department_figures"
WARD_INFLOW = "ward_inflow"
BED_BOARD = "bed_board"

_STILL_ADMITTED = "still_admitted"
_GROUP_KEYS = ["department", "gender"]


def start_star_upserts(
    events: DataFrame,
    gold: str,
    checkpoint: str,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Upsert each silver micro-batch into the star schema, publishing its three tables atomically.

    The stream tracks each patient's admission dates, so a batch reads only those fact partitions.
    This pruning requires the stream to be the only writer; otherwise it scans all partitions.
    """

    def process_batch(batch: DataFrame, tables: TableFolder) -> None:
        incoming, known_days = split_known_days(batch)
        upsert_star(
            incoming,
            tables,
            now or utc_now(),
            known_days if is_only_writer(tables) else None,
        )

    return start_table_update_stream(
        with_known_days(events), process_batch, gold, checkpoint, every
    )


def start_department_figures(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Maintain ``DEPARTMENT_FIGURES``: KPIs based on each patient's latest admission.

    The state store holds each patient's latest admission. A newer one is added to its group and
    the superseded one is subtracted from its own. All sums are integers, which avoids rounding
    drift. Admitted patients are stored separately, because a discharge time can pass without a
    new event.
    """

    def process_batch(batch: DataFrame, tables: TableFolder) -> None:
        batch = checkpointed(batch)
        incoming = batch.select("new.*")
        unaffected = tables.read(_STILL_ADMITTED, incoming.schema).join(
            incoming, "patient_id", "anti"
        )
        candidates = unaffected.unionByName(incoming.filter(has_ward()))
        admitted = tables.replace(
            _STILL_ADMITTED, candidates.filter(is_admitted(now or utc_now()))
        )

        deltas = _signed_kpi_deltas(incoming, 1).unionByName(
            _signed_kpi_deltas(batch.select("old.*"), -1)
        )
        previous_totals = tables.read(DEPARTMENT_FIGURES, deltas.schema).select(
            *deltas.columns
        )
        tables.replace(
            DEPARTMENT_FIGURES,
            _aggregate_kpis(previous_totals.unionByName(deltas), admitted),
        )

    changes = track_latest_admission_changes(
        events, "patient_id", *WARD_KEY, "gender", "discharge_time"
    )
    return start_table_update_stream(changes, process_batch, folder, checkpoint, every)


def start_ward_inflow(
    events: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``WARD_INFLOW``: admissions per ward in 24-hour windows sliding every six hours.

    There is no watermark, so a report that arrives weeks late still updates its windows.
    """

    def process_batch(updates: DataFrame, tables: TableFolder) -> None:
        with adaptive_execution(tables.spark):
            upsert(
                updates,
                tables,
                WARD_INFLOW,
                [*WARD_KEY, "window_start"],
                partition_by_day("window_start"),
            )

    reports = events.filter(has_patient()).select(*WARD_KEY, *STAY_KEY)
    counts = (
        deduplicate_stream(reports, reports.columns)
        .groupBy(*WARD_KEY, window("admission_time", "24 hours", "6 hours"))
        .agg(count("*").alias("admissions"))
        .select(
            *WARD_KEY,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "admissions",
        )
    )
    return start_table_update_stream(counts, process_batch, folder, checkpoint, every)


def start_bed_board(
    events: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``BED_BOARD``: the latest occupant of each bed. State is one row per bed."""
    occupants = events.filter(has_bed()).select(
        *BED_KEY,
        "event_id",
        "patient_id",
        "department",
        "admission_time",
        "discharge_time",
    )
    by_hospital = PartitionSpec("hospital", col("hospital_id"))
    process_batch = partial(upsert, name=BED_BOARD, keys=BED_KEY, division=by_hospital)
    return start_table_update_stream(
        latest_by(occupants, BED_KEY, RECENCY_ORDER),
        process_batch,
        folder,
        checkpoint,
        every,
    )


def read_bed_board(tables: TableFolder, now: datetime) -> DataFrame:
    """Read the bed board and derive ``is_occupied``, since a bed can free up without an event."""
    return tables.read(BED_BOARD).withColumn("is_occupied", is_admitted(now))


def _signed_kpi_deltas(admissions: DataFrame, sign: int) -> DataFrame:
    def apply_sign(amount: Column) -> Column:
        return sign * coalesce(amount.cast("long"), lit(0))

    return admissions.filter(has_ward()).select(
        *_GROUP_KEYS,
        apply_sign(lit(1)).alias("patient_count"),
        apply_sign(stay_hours() > OVERSTAY_HOURS).alias("overstay_count"),
        apply_sign(col("discharge_time").isNotNull()).alias("timed_count"),
        apply_sign(stay_seconds()).alias("total_seconds"),
    )


def _aggregate_kpis(contributions: DataFrame, admitted: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in contributions.columns
        if name not in _GROUP_KEYS
    ]
    totals = (
        contributions.groupBy(*_GROUP_KEYS).agg(*sums).filter(col("patient_count") > 0)
    )
    admitted_counts = admitted.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("admitted_count")
    )
    mean_hours = try_divide("total_seconds", "timed_count") / SECONDS_PER_HOUR
    return (
        join_null_safe(totals, admitted_counts, _GROUP_KEYS, "left")
        .fillna(0, "admitted_count")
        .withColumn("avg_treatment_duration", mean_hours)
    )
