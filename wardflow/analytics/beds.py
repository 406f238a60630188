"""Bed-level analytics: utilisation, idle time, double bookings and contact clusters.

Each job scans a bed's stays in time order with a running maximum of discharge time. This avoids
pairwise comparisons, so the jobs tolerate data skew from a placeholder bed with many stays.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    sequence,
    struct,
    when,
)

from wardflow.analytics.census import explode_census_changes
from wardflow.functions.measures import has_bed
from wardflow.functions.times import (
    HOUR,
    MICROSECOND,
    WEEK,
    elapsed,
    microseconds_to_units,
    time_bucket_index,
    time_bucket_start,
)
from wardflow.operators.components import connected_components
from wardflow.operators.ordering import (
    SlicedWindow,
    ScanFunction,
    max_before,
    sum_before,
)
from wardflow.plans.events import stays_with_duration
from wardflow.schemas import BED_KEY, WARD_KEY

# A bed reoccupied within this interval after a discharge may still transmit an infection.
CONTACT_GAP = timedelta(hours=2)


def compute_weekly_utilisation(events_df: DataFrame) -> DataFrame:
    """Compute occupied bed-hours as a percentage of available bed-hours per hospital and week.

    Each stay is clipped to start once the bed's earlier stays have ended, so overlaps count once.
    """
    start = greatest("admission_time", "taken_until")
    end = col("discharge_time")
    week_start = time_bucket_start(col("week"), WEEK)
    occupied_micros = elapsed(
        greatest(start, week_start), least(end, week_start + WEEK)
    )
    is_first_use = col("taken_until").isNull() & (start >= week_start)
    bed_count = F.sum(count_if(is_first_use)).over(Window.partitionBy("hospital_id"))
    return (
        _scan_stays_by_bed(events_df, taken_until=max_before(end))
        .filter(end > start)
        .withColumn(
            "week",
            explode(
                sequence(
                    time_bucket_index(start, WEEK),
                    time_bucket_index(end - MICROSECOND, WEEK),
                )
            ),
        )
        .groupBy("hospital_id", week_start.cast("date").alias("week_start"))
        .agg(
            bed_count.alias("bed_count"),
            microseconds_to_units(
                F.sum(occupied_micros.cast("decimal(28, 0)")), HOUR
            ).alias("occupied_hours"),
        )
        .withColumn(
            "utilisation_percent",
            100 * col("occupied_hours") / (WEEK / HOUR * col("bed_count")),
        )
    )


def compute_turnover_intervals(events_df: DataFrame) -> DataFrame:
    """Summarise bed idle time between a discharge and the next admission for each ward.

    A bed's first stay and double bookings are excluded. A quick turnover is one within
    ``CONTACT_GAP``, which leaves little time for cleaning.
    """
    previous_discharge = col("taken_until")
    admission = col("admission_time")
    idle_hours = microseconds_to_units(elapsed(previous_discharge, admission), HOUR)
    return (
        _scan_stays_by_bed(
            events_df, "department", taken_until=max_before(col("discharge_time"))
        )
        .filter(admission >= previous_discharge)
        .groupBy(*WARD_KEY)
        .agg(
            count("*").alias("turnovers"),
            count_if(admission <= previous_discharge + CONTACT_GAP).alias(
                "quick_turnovers"
            ),
            avg(idle_hours).alias("mean_idle_hours"),
            F.max(idle_hours).alias("max_idle_hours"),
        )
    )


def find_double_bookings(events_df: DataFrame) -> DataFrame:
    """Find admissions to occupied beds, with the conflicting stays' count and latest discharge."""
    # On timestamp ties, a discharge (-1) sorts before an admission (1), freeing the bed first.
    order_cols = ["time", "change", "event_id"]
    reference_df = events_df.select(*BED_KEY, "event_id", explode_census_changes())
    changes_df = (
        stays_with_duration(events_df, *BED_KEY)
        .filter(has_bed())
        .select("*", explode_census_changes())
    )
    return (
        SlicedWindow(reference_df, BED_KEY, order_cols)
        .scan(
            changes_df,
            conflicts=sum_before(col("change")),
            occupied_until=max_before(col("discharge_time")),
        )
        .filter((col("change") > 0) & (col("conflicts") > 0))
        .select(
            "event_id",
            "patient_id",
            *BED_KEY,
            "admission_time",
            "conflicts",
            "occupied_until"
        )
    )


def find_contact_clusters(
    events_df: DataFrame, max_gap: timedelta = CONTACT_GAP
) -> DataFrame:
    """Cluster patients linked transitively by same-bed stays at most ``max_gap`` apart.

    Linking each stay to the bed's earlier stay with the latest discharge yields the same connected
    components as linking all overlapping or adjacent stays, with only one edge per stay.
    """
    previous_occupant = max_before(struct("discharge_time", "patient_id"))
    is_contact = col("admission_time") <= col("last_to_leave.discharge_time") + max_gap
    contact_id = when(is_contact, col("last_to_leave.patient_id")).otherwise(
        col("patient_id")
    )
    edges_df = _scan_stays_by_bed(events_df, last_to_leave=previous_occupant).select(
        col("patient_id").alias("node"), contact_id.alias("neighbour")
    )
    return connected_components(edges_df).toDF(
        "patient_id", "cluster_id", "cluster_size"
    )


def _scan_stays_by_bed(
    events_df: DataFrame, *columns: str, **scan_functions: ScanFunction
) -> DataFrame:
    bed_stays_df = stays_with_duration(events_df, *BED_KEY, *columns).filter(has_bed())
    return SlicedWindow(events_df, BED_KEY, ["admission_time", "event_id"]).scan(
        bed_stays_df, **scan_functions
    )
