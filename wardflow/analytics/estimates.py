"""Approximate aggregations that keep shuffles small regardless of event volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from wardflow.analytics.stay_lengths import PERCENTILES
from wardflow.functions.measures import has_patient
from wardflow.functions.times import day_of, month_of
from wardflow.plans.star import Star
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, standard error about 0.8%.
SKETCH_PRECISION = 14

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Bucket count multiplier: infrequent ids fill a bucket to about a tenth of the frequency threshold.
HASH_BUCKET_FACTOR = 10


def estimate_distinct_patients(events_df: DataFrame) -> DataFrame:
    """Estimate distinct patients per hospital and month, per hospital, per month and overall.

    Totals merge the finest-grained sketches, so events are scanned once and no patient is
    double-counted.
    """
    scopes = lit(["hospital_month", "hospital", "month", "all"])
    return (
        _build_patient_sketches(
            events_df,
            "hospital_id",
            month_of("admission_time").alias("admission_month"),
        )
        .cube("hospital_id", "admission_month")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            *_sketch_union_aggregates(),
        )
        .select(
            "scope", "hospital_id", "admission_month", "event_count", "patient_estimate"
        )
    )


def build_daily_patient_sketches(events_df: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HLL sketch per department and admission day for storage."""
    return _build_patient_sketches(
        events_df, "department", day_of("admission_time").alias("day")
    )


def estimate_rolling_distinct_patients(
    daily_sketches_df: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate distinct patients per department over a rolling window ending on each active day."""
    report_dates = explode(sequence("day", date_add("day", window_days - 1)))
    return (
        daily_sketches_df.withColumn("report_date", report_dates)
        .groupBy("department", "report_date")
        .agg(*_sketch_union_aggregates(), F.max("day").alias("last_active_day"))
        .filter(col("last_active_day") == col("report_date"))
        .drop("last_active_day")
    )


def estimate_stay_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of length of stay per ward from the fact table."""
    facts_with_duration_df = star.facts.filter(col("length_of_stay_hours").isNotNull())
    probabilities = list(PERCENTILES.values())
    quantiles = percentile_approx(
        "length_of_stay_hours", probabilities, QUANTILE_ACCURACY
    )
    grouped_facts = star.with_ward(facts_with_duration_df).groupBy(*WARD_KEY)
    return grouped_facts.agg(
        count("*").alias("fact_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def find_frequent_patients(events_df: DataFrame, one_in: int = 5_000) -> DataFrame:
    """Find heavy hitters: patient ids in at least ``1 / one_in`` of the events that have an id.

    Events are first counted in a fixed number of hash buckets. A frequent id makes its bucket
    frequent, so only ids in those buckets are counted individually. There are no false negatives,
    and the counts are exact (Fang et al., "Computing iceberg queries efficiently", 1998).
    """
    bucket = pmod(xxhash64("patient_id"), lit(HASH_BUCKET_FACTOR * one_in))
    patient_events_df = events_df.filter(has_patient()).select(
        "patient_id", bucket.alias("bucket")
    )
    bucket_counts_df = checkpointed(patient_events_df.groupBy("bucket").count())
    total_events = lit(bucket_counts_df.agg(F.sum("count")).first()[0] or 0).cast(
        "long"
    )
    is_frequent = col("count") * one_in >= total_events
    # Safe to broadcast: at most ``one_in`` buckets can reach the threshold.
    return (
        patient_events_df.join(
            broadcast(bucket_counts_df.filter(is_frequent)), "bucket", "left_semi"
        )
        .groupBy("patient_id")
        .count()
        .filter(is_frequent)
        .select(
            "patient_id",
            col("count").alias("event_estimate"),
            total_events.alias("total_events"),
        )
    )


def _build_patient_sketches(
    events_df: DataFrame, *group_cols: str | Column
) -> DataFrame:
    # Hash the id first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("patient_id"), SKETCH_PRECISION)
    grouped_events = events_df.filter(has_patient()).groupBy(*group_cols)
    return grouped_events.agg(count("*").alias("event_count"), sketch.alias("patients"))


def _sketch_union_aggregates() -> list[Column]:
    return [
        F.sum("event_count").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    ]
