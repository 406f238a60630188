"""Daily admissions per department, forecast as a linear trend times a weekday profile."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wardflow.analytics.arrivals import count_daily_admissions
from wardflow.scratch import checkpointed

# The trend is fitted on all history, with weekly weights that decay at this half-life.
HALF_LIFE_WEEKS = 1.5

# Slope shrinkage: the slope is halved if the history's weighted standard deviation is this long.
SLOPE_PRIOR_DAYS = 7

# Admission count at which the department and global weekday profiles have equal weight.
PROFILE_PRIOR_ADMISSIONS = 2_000


def forecast_admissions(
    events: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Return forecast and actual admissions for ``days`` days starting at ``first_day``.

    Every department with an earlier stay is forecast, training on all days from its first stay
    until the day before ``first_day``. After the daily aggregation, the job processes only one
    row per department and calendar day.
    """
    daily_df = checkpointed(_build_daily_series(events, first_day, days))
    global_df = daily_df.groupBy("day", "week", "weekday").agg(
        F.sum("observed").alias("observed")
    )
    global_df = _with_weekday_factor(global_df, "common_factor").select(
        "day", "common_factor"
    )

    total_observed = F.sum("observed").over(Window.partitionBy("department"))
    dept_weight = total_observed / (total_observed + PROFILE_PRIOR_ADMISSIONS)
    factor = dept_weight * col("own_factor") + (1 - dept_weight) * col("common_factor")
    # Divide each week's admissions by its summed weekday factors so partial weeks get a level too.
    week_window = Window.partitionBy("department", "week")
    level = try_divide(
        F.sum("observed").over(week_window), F.sum("factor").over(week_window)
    )
    return (
        _with_weekday_factor(daily_df, "own_factor", "department")
        .join(global_df, "day")
        .withColumn("factor", factor)
        .withColumns({"level": level, "middle": avg("day").over(week_window)})
        .withColumn(
            "forecast_admissions", greatest(_linear_trend() * col("factor"), lit(0.0))
        )
        .filter(col("day") >= 0)
        .withColumn("forecast_date", date_add(lit(first_day), "day"))
        .select(
            "department", "forecast_date", "actual_admissions", "forecast_admissions"
        )
    )


def _build_daily_series(events: DataFrame, first_day: date, days: int) -> DataFrame:
    """Build a zero-filled daily series for each department, starting at its first stay.

    ``day`` is the offset from ``first_day``; ``observed`` is null where ``day >= 0``.
    """
    day = col("day")
    admissions = coalesce(try_element_at("by_day", day), lit(0))
    admissions_by_day = map_from_entries(collect_list(struct(day, "admissions")))
    return (
        count_daily_admissions(events, "department")
        .withColumn("day", datediff("admission_date", lit(first_day)))
        .groupBy("department")
        .agg(admissions_by_day.alias("by_day"), F.min(day).alias("day"))
        .filter(day < 0)
        .withColumn("day", explode(sequence(day, lit(days - 1))))
        .select(
            "department",
            day,
            floor(day / 7).alias("week"),
            pmod(day, lit(7)).alias("weekday"),
            admissions.alias("actual_admissions"),
            when(day < 0, admissions).alias("observed"),
        )
    )


def _linear_trend() -> Column:
    """Fit a weighted least-squares line to a department's weekly levels and evaluate it per day."""
    midpoint, level = col("middle"), col("level")
    weight = when(level.isNotNull(), F.pow(2, col("week") / HALF_LIFE_WEEKS))
    dept_window = Window.partitionBy("department")

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(dept_window), F.sum(weight).over(dept_window)
        )

    regularized_var = (
        weighted_mean(midpoint * midpoint)
        - weighted_mean(midpoint) ** 2
        + SLOPE_PRIOR_DAYS**2
    )
    slope = (
        weighted_mean(midpoint * level) - weighted_mean(midpoint) * weighted_mean(level)
    ) / regularized_var
    return weighted_mean(level) + slope * (col("day") - weighted_mean(midpoint))


def _with_weekday_factor(daily_df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Add each weekday's ratio to the full-week mean, using the median for robustness to spikes."""
    week_window = Window.partitionBy(*keys, "week")
    week_mean = when(
        count("observed").over(week_window) == 7, avg("observed").over(week_window)
    )
    median_ratio = median(name).over(Window.partitionBy(*keys, "weekday"))
    ratios_df = daily_df.withColumn(name, try_divide("observed", week_mean))
    return ratios_df.withColumn(name, coalesce(median_ratio, lit(1.0)))
