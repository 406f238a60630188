"""Setting aside the events that arrive far behind their hospital's feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.times import day_of
from wardflow.operators.ordering import SlicedWindow, max_before
from wardflow.plans.events import RECENCY_ORDER
from wardflow.scratch import checkpointed
from wardflow.sources.table_folder import PartitionSpec, TableFolder
from wardflow.streaming.runner import start_table_update_stream

TIMELY_EVENTS = "timely_events"
LATE_EVENTS = "late_events"
FEED_PROGRESS = "feed_progress"

ALLOWED_LATENESS = timedelta(hours=72)


def start_late_routing(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each event to ``TIMELY_EVENTS`` or ``LATE_EVENTS``, so that none is lost.

    An event is late if its admission lies more than ``lateness`` before ``newest_admission``, the
    latest that its hospital reported under a lower ``event_id``. Unlike a watermark, this is
    judged per hospital and per row. Should a batch bring lower ids than an earlier one did, the
    stored events after them are judged again, so the result never depends on the batches.
    """
    behind = col("newest_admission") - col("admission_time")
    is_late = coalesce(behind > lateness, lit(False))

    def route(batch: DataFrame, tables: TableFolder) -> None:
        batch = checkpointed(batch)
        label = concat_ws("_", day_of("ingested_at"), lit(tables.version))
        division = PartitionSpec("day of arrival and batch", label)
        progress = tables.read(
            FEED_PROGRESS, _compute_high_watermarks(batch, division).schema
        )
        reopened = _find_partitions_to_rewrite(progress, batch)
        timely, late = (
            tables.read_parts(it, division, reopened, batch.schema)
            for it in (TIMELY_EVENTS, LATE_EVENTS)
        )
        settled = progress.filter(~col("part").isin(reopened))
        judged = checkpointed(
            _with_newest_admission(batch, timely.union(late), settled)
        )
        # Judging leaves the events in ranges of ids. Where ids follow arrival, a day is together.
        gathered = division.gather_scattered(judged)
        tables.replace_parts(
            TIMELY_EVENTS, division, reopened, gathered.filter(~is_late)
        )
        tables.replace_parts(LATE_EVENTS, division, reopened, gathered.filter(is_late))
        tables.replace(
            FEED_PROGRESS,
            settled.unionByName(_compute_high_watermarks(judged, division)),
        )

    unjudged = events.withColumn("newest_admission", lit(None).cast("timestamp_ntz"))
    return start_table_update_stream(unjudged, route, folder, checkpoint, every)


def _compute_high_watermarks(events: DataFrame, division: PartitionSpec) -> DataFrame:
    """How far each hospital got in each part: its highest event id and newest admission."""
    keys = [
        division.part.alias("part"),
        day_of("ingested_at").alias("day"),
        "hospital_id",
    ]
    return events.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in RECENCY_ORDER]
    )


def _find_partitions_to_rewrite(progress: DataFrame, batch: DataFrame) -> list[str]:
    """The parts that reach beyond the batch's first event, and the many of a day that is over.

    Rewriting the latter leaves one part for each past day, however many batches it had.
    """
    first_id = batch.agg(F.min("event_id")).scalar()
    today = batch.agg(F.max(day_of("ingested_at"))).scalar()
    overtaken = progress.filter(col("event_id") >= first_id).select("part")
    past = progress.filter(col("day") < today)
    days = past.groupBy("day").agg(collect_set("part").alias("parts"))
    scattered = days.filter(size("parts") > 1).select(explode("parts"))
    return [part for (part,) in overtaken.union(scattered).distinct().collect()]


def _with_newest_admission(
    batch: DataFrame, stored: DataFrame, settled: DataFrame
) -> DataFrame:
    """The batch and the reopened events with their ``newest_admission``.

    A stored event already knows all other stored ones, so only the batch can change its value.
    """
    # The settled progress joins in as rows without an event id, which sort first.
    before = settled.groupBy("hospital_id").agg(
        F.max("admission_time").alias("admission_time")
    )
    events = batch.selectExpr("*", "true AS is_new").union(
        stored.selectExpr("*", "false")
    )
    admission = col("admission_time")
    is_new = col("is_new")
    scanned = SlicedWindow(events, ["hospital_id"], ["event_id"], aligned=True).scan(
        events.unionByName(before, allowMissingColumns=True),
        of_all=max_before(admission),
        of_new=max_before(when(is_new, admission)),
    )
    newest = when(is_new, col("of_all")).otherwise(
        greatest("newest_admission", "of_new")
    )
    judged = scanned.filter(is_new.isNotNull()).withColumn("newest_admission", newest)
    return judged.select(batch.columns)
