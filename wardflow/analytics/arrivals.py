"""Admission patterns: daily surge detection and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    hour,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from wardflow.functions.times import day_of
from wardflow.operators.calendar import fill_missing_days
from wardflow.plans.events import latest_stay_reports

BASELINE_DAYS = 28
SURGE_FACTOR = 1.5
HOURS_PER_WEEK = 168


def count_daily_admissions(events_df: DataFrame, group_col: str) -> DataFrame:
    """Count admissions by ``group_col`` and ``admission_date``."""
    grouped_stays = latest_stay_reports(events_df, group_col).groupBy(
        group_col, day_of("admission_time").alias("admission_date")
    )
    return grouped_stays.agg(count("*").alias("admissions"))


def flag_surge_days(events_df: DataFrame) -> DataFrame:
    """Count daily admissions per hospital and flag surges against the prior four-week mean."""
    daily_df = count_daily_admissions(events_df, "hospital_id")
    daily_window = Window.partitionBy("hospital_id").orderBy("admission_date")
    has_baseline = row_number().over(daily_window) > BASELINE_DAYS
    baseline_total = when(
        has_baseline,
        F.sum("admissions").over(daily_window.rowsBetween(-BASELINE_DAYS, -1)),
    )
    # Compare totals rather than means so rounding cannot affect a day exactly at the threshold.
    is_surge = col("admissions") * BASELINE_DAYS > SURGE_FACTOR * baseline_total
    return fill_missing_days(daily_df, ["hospital_id"], "admission_date").withColumns(
        {
            "mean_7d": avg("admissions").over(daily_window.rowsBetween(-6, 0)),
            "baseline": baseline_total / BASELINE_DAYS,
            "is_surge": coalesce(is_surge, lit(False)),
        }
    )


def build_weekly_heatmap(events_df: DataFrame) -> DataFrame:
    """Count admissions per department for all 168 hours of the week (Monday is day 1)."""
    hour_of_week = weekday(day_of("admission_time")) * 24 + hour("admission_time")
    admissions = coalesce(try_element_at("by_hour", "hour"), lit(0))
    return (
        latest_stay_reports(events_df, "department")
        .groupBy("department", hour_of_week.alias("hour"))
        .count()
        .groupBy("department")
        .agg(
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
            F.sum("count").alias("total"),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .select(
            "department",
            (floor(col("hour") / 24) + 1).cast("int").alias("day_of_week"),
            (col("hour") % 24).alias("hour_of_day"),
            admissions.alias("admissions"),
            (admissions / col("total")).alias("share"),
        )
    )
