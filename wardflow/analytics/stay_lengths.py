"""Length-of-stay analytics: exact percentiles and case-mix-adjusted hospital benchmarks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    try_divide,
    when,
)

from wardflow.functions.measures import SECONDS_PER_HOUR, age_band, stay_seconds
from wardflow.functions.times import month_of
from wardflow.operators.joins import broadcast_if_small, join_null_safe
from wardflow.plans.events import stays_with_duration
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

_MONTHLY_QUANTILES = PERCENTILES | {"max_hours": 1.0}
_GROUP_KEYS = ["department", "admission_month"]


def compute_monthly_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact, interpolated length-of-stay percentiles per department and month.

    Spark's ``percentile`` would hold a group's values in one task. Instead, an hourly histogram
    locates the buckets with the target ranks, and a per-second histogram of those finds the values.
    """
    durations = checkpointed(
        stays_with_duration(events, "department")
        .withColumns(
            {"admission_month": month_of("admission_time"), "seconds": stay_seconds()}
        )
        .select(*_GROUP_KEYS, "seconds")
    ).withColumn("hour", floor(col("seconds") / SECONDS_PER_HOUR))
    hour_buckets = checkpointed(_find_percentile_buckets(durations))
    bucket_window = Window.partitionBy(*_GROUP_KEYS, "hour").orderBy("seconds")
    return (
        join_null_safe(
            durations, broadcast_if_small(hour_buckets), [*_GROUP_KEYS, "hour"]
        )
        .groupBy(*hour_buckets.columns, "seconds")
        .agg(count("*").alias("stays"))
        .withColumn(
            "shorter",
            col("shorter") + F.sum("stays").over(bucket_window) - col("stays"),
        )
        .groupBy(*_GROUP_KEYS, "stay_count")
        .agg(
            *[
                _interpolate_percentile_hours(quantile).alias(name)
                for name, quantile in _MONTHLY_QUANTILES.items()
            ]
        )
    )


def benchmark_hospitals(events: DataFrame) -> DataFrame:
    """Compare each hospital's observed care hours to those expected for its department and age mix.

    A ``stay_index`` above 1 means longer stays than comparable patients have elsewhere.
    """
    peer_window = Window.partitionBy("department", "age_band")
    peer_mean = F.sum("hours").over(peer_window) / F.sum("stays").over(peer_window)
    return (
        stays_with_duration(events, *WARD_KEY, "age")
        .groupBy(*WARD_KEY, age_band().alias("age_band"))
        .agg(
            count("*").alias("stays"),
            (F.sum(stay_seconds()) / SECONDS_PER_HOUR).alias("hours"),
        )
        .withColumn("expected", col("stays") * peer_mean)
        .groupBy("hospital_id")
        .agg(
            F.sum("stays").alias("stay_count"),
            F.sum("hours").alias("observed_hours"),
            F.sum("expected").alias("expected_hours"),
        )
        .withColumn("stay_index", try_divide("observed_hours", "expected_hours"))
    )


def _find_percentile_buckets(durations: DataFrame) -> DataFrame:
    """Return each group's hourly buckets that contain a target rank.

    ``shorter`` counts the stays in lower buckets, and ``stay_count`` is the group total.
    """
    group_window = Window.partitionBy(*_GROUP_KEYS)
    positions = [_position(quantile) for quantile in _MONTHLY_QUANTILES.values()]
    ranks = [*map(floor, positions), *map(ceil, positions)]
    return (
        durations.groupBy(*_GROUP_KEYS, "hour")
        .agg(count("*").alias("stays"))
        .withColumn(
            "shorter", F.sum("stays").over(group_window.orderBy("hour")) - col("stays")
        )
        .withColumn("stay_count", F.sum("stays").over(group_window))
        .filter(exists(array(*ranks), _bucket_contains_rank))
        .drop("stays")
    )


def _position(quantile: float) -> Column:
    """Return the quantile's zero-based fractional rank in a group's sorted durations."""
    return quantile * (col("stay_count") - 1)


def _bucket_contains_rank(rank: Column) -> Column:
    return rank.between(col("shorter"), col("shorter") + col("stays") - 1)


def _interpolate_percentile_hours(quantile: float) -> Column:
    def seconds_at(rank: Column) -> Column:
        return F.max(when(_bucket_contains_rank(rank), col("seconds")))

    position = _position(quantile)
    lower = seconds_at(floor(position))
    upper = seconds_at(ceil(position))
    return (lower + (upper - lower) * (position - floor(position))) / SECONDS_PER_HOUR
