"""Patient census: the number of patients present over time.

Each stay emits +1 at admission and -1 at discharge, and a running sum gives the census. The cost
therefore scales with the number of stays, not with their duration or overlap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from wardflow.functions.measures import OVERSTAY_HOURS
from wardflow.functions.times import (
    HOUR,
    MICROSECOND,
    day_of,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
)
from wardflow.operators.calendar import fill_missing_days
from wardflow.operators.joins import broadcast_if_small, join_null_safe
from wardflow.operators.ordering import SlicedWindow, sum_before
from wardflow.plans.events import stays_with_duration
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

PLANNING_PERIOD = timedelta(weeks=4)


def compute_hourly_census(events_df: DataFrame, now: datetime) -> DataFrame:
    """Count present and overstaying patients per occupied ward at each full hour up to ``now``."""
    return _compute_census(stays_with_duration(events_df, *WARD_KEY), now)


def _compute_census(stays_df: DataFrame, now: datetime) -> DataFrame:
    admission = col("admission_time")
    discharge = col("discharge_time")
    end_hour = (
        least(
            time_bucket_index(discharge - MICROSECOND, HOUR),
            time_bucket_index(timestamp_literal(now), HOUR),
        )
        + 1
    )
    start_hour = time_bucket_index(admission - MICROSECOND, HOUR) + 1
    overstay_start_hour = time_bucket_index(admission, HOUR) + OVERSTAY_HOURS + 1

    def make_change(hour: Column, present_delta: int, overstay_delta: int) -> Column:
        return struct(
            least(hour, col("gone_from")).alias("hour"),
            lit(present_delta).alias("present"),
            lit(overstay_delta).alias("overstaying"),
        )

    changes = array(
        make_change(start_hour, 1, 0),
        make_change(overstay_start_hour, 0, 1),
        make_change(end_hour, -1, -1),
    )
    # After aggregation, each ward's window partition has at most one row per calendar hour.
    hourly_window = Window.partitionBy(*WARD_KEY).orderBy("hour")
    return (
        stays_df.withColumn("gone_from", end_hour)
        .select(*WARD_KEY, inline(changes))
        .groupBy(*WARD_KEY, "hour")
        .agg(
            F.sum(F.sum("present")).over(hourly_window).alias("patients_present"),
            F.sum(F.sum("overstaying")).over(hourly_window).alias("overstaying"),
            lead("hour").over(hourly_window).alias("next_change"),
        )
        .filter(col("patients_present") > 0)
        .withColumn("hour", explode(sequence("hour", col("next_change") - 1)))
        .withColumn("census_time", time_bucket_start(col("hour"), HOUR))
        .select(*WARD_KEY, "census_time", "patients_present", "overstaying")
    )


def estimate_bed_demand(
    events_df: DataFrame,
    now: datetime,
    period: timedelta = PLANNING_PERIOD,
    percentile: int = 95,
) -> DataFrame:
    """Estimate beds needed per ward as a percentile of its hourly census over the last ``period``.

    Sizing by the mean leaves a ward short of beds half the time, while sizing by the peak
    overprovisions for a single spike. Both are included for comparison.
    """
    total_hours = period // HOUR
    max_shortage_hours = total_hours * (100 - percentile) // 100
    census = col("patients_present")
    rank = row_number().over(Window.partitionBy(*WARD_KEY).orderBy(census.desc()))
    recent_stays_df = stays_with_duration(events_df, *WARD_KEY).filter(
        col("discharge_time") > timestamp_literal(now - period)
    )
    return (
        _compute_census(recent_stays_df, now)
        .filter(col("census_time") > timestamp_literal(now - period))
        .withColumn("to_cover", when(rank > max_shortage_hours, census).otherwise(0))
        .groupBy(*WARD_KEY)
        .agg(
            (F.sum(census) / total_hours).alias("mean_patients"),
            F.max(census).alias("peak_patients"),
            F.max("to_cover").alias("beds_needed"),
        )
    )


def compute_daily_census(events_df: DataFrame) -> DataFrame:
    """Compute daily admissions, discharges and closing census per hospital, filling date gaps."""
    daily_df = (
        stays_with_duration(events_df, "hospital_id")
        .select("hospital_id", explode_census_changes())
        .groupBy("hospital_id", day_of("time").alias("flow_date"))
        .agg(
            count_if(col("change") > 0).alias("admissions"),
            count_if(col("change") < 0).alias("discharges"),
        )
    )
    daily_window = Window.partitionBy("hospital_id").orderBy("flow_date")
    return fill_missing_days(daily_df, ["hospital_id"], "flow_date").withColumn(
        "closing_census",
        F.sum(col("admissions") - col("discharges")).over(daily_window),
    )


def compute_peak_census(events_df: DataFrame) -> DataFrame:
    """Compute each ward's all-time peak census and the time it was first reached.

    Hourly aggregates prune most hours, so only the remaining ones are sorted by exact timestamp.
    """
    stays_df = checkpointed(
        stays_with_duration(events_df, *WARD_KEY).drop("patient_id", "event_id")
    )
    changes_df = stays_df.select(*WARD_KEY, explode_census_changes())
    changes_df = changes_df.withColumn("hour", time_bucket_index(col("time"), HOUR))
    candidate_hours_df = checkpointed(_find_candidate_peak_hours(changes_df))
    net_changes_df = checkpointed(
        join_null_safe(
            changes_df, broadcast_if_small(candidate_hours_df), [*WARD_KEY, "hour"]
        )
        .groupBy(*candidate_hours_df.columns, "time")
        .agg(F.sum("change").alias("net"))
    )
    census = col("opening") + col("net_before") + col("net")
    return (
        SlicedWindow(net_changes_df, [*WARD_KEY, "hour"], ["time"])
        .scan(net_changes_df, net_before=sum_before(col("net")))
        .groupBy(*WARD_KEY, "stay_count")
        .agg(
            F.max(census).alias("peak_patients"),
            min_by("time", struct(-census, "time")).alias("peak_time"),
        )
    )


def explode_census_changes() -> Column:
    """Explode each stay into two (``time``, ``change``) rows: +1 at admission, -1 at discharge."""
    changes = stack(
        lit(2), col("admission_time"), lit(1), col("discharge_time"), lit(-1)
    )
    return changes.alias("time", "change")


def _find_candidate_peak_hours(changes_df: DataFrame) -> DataFrame:
    """Find hours whose ``opening`` census plus arrivals is at least the ward's maximum opening."""
    ward_window = Window.partitionBy(*WARD_KEY)
    return (
        changes_df.groupBy(*WARD_KEY, "hour")
        .agg(
            F.sum("change").alias("net"), count_if(col("change") > 0).alias("arrivals")
        )
        .withColumn(
            "opening", F.sum("net").over(ward_window.orderBy("hour")) - col("net")
        )
        .withColumns(
            {
                "reached": F.max("opening").over(ward_window),
                "stay_count": F.sum("arrivals").over(ward_window),
            }
        )
        .filter(col("opening") + col("arrivals") >= col("reached"))
        .select(*WARD_KEY, "hour", "opening", "stay_count")
    )
