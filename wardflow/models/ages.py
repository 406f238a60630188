"""Impute missing and implausible ages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, try_divide, when

from wardflow.functions.measures import MAX_AGE, plausible_age
from wardflow.functions.times import timestamp_literal
from wardflow.operators.joins import (
    broadcast_if_small,
    find_skewed_keys,
    join_null_safe,
    join_salted,
)
from wardflow.plans import silver
from wardflow.scratch import checkpointed

# Prior weight, in reports, used to shrink each department's mean towards the global mean.
DEPARTMENT_PRIOR_REPORTS = 10

# A patient's mean gets half weight when their ages have this standard deviation. Placeholder ids,
# which many people share, have much higher variance and so fall back to the department estimate.
AGE_STDDEV_TOLERANCE_YEARS = 5.0


def impute_ages(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the age for every parseable payload from valid ages ingested before ``cutoff``.

    The estimate is refined hierarchically from the global mean to the department mean to the
    patient mean. Each level uses leave-one-out sums, so a row's age never leaks into its own
    estimate. ``repaired_age`` is the valid age if there is one, otherwise the estimate.
    """
    known_age = when(col("ingested_at") < timestamp_literal(cutoff), plausible_age())
    reports = checkpointed(
        silver.parse(bronze, "patient_id", "department", "age")
        .filter("is_object")
        .withColumns({"valid_age": plausible_age(), "known": known_age.cast("long")})
        .select("event_id", "patient_id", "department", "valid_age", "known")
    )
    department_stats = _aggregate_age_stats(reports, "department")
    patient_stats = _aggregate_age_stats(reports, "patient_id")
    totals = department_stats.agg(
        *[F.sum(col("by_department")[power]) for power in (0, 1)]
    ).first()

    global_sums = lit([total or 0 for total in totals])
    estimate = _smoothed_mean(global_sums, lit(MAX_AGE / 2), 1)
    estimate = _smoothed_mean(col("by_department"), estimate, DEPARTMENT_PRIOR_REPORTS)
    estimate = _blend_with_patient_mean(col("by_patient_id"), estimate)
    department_lookup = broadcast_if_small(department_stats)
    enriched = join_null_safe(reports, department_lookup, ["department"], "left")
    skewed_keys = find_skewed_keys(reports, ["patient_id"])
    return (
        join_salted(
            enriched, patient_stats, ["patient_id"], "event_id", "left", skewed_keys
        )
        .select("event_id", "valid_age", estimate.alias("estimated_age"))
        .withColumn(
            "repaired_age", coalesce("valid_age", F.round("estimated_age").cast("int"))
        )
    )


def _known_age_power(power: int) -> Column:
    return coalesce(F.pow("known", power).cast("long"), lit(0))


def _aggregate_age_stats(reports: DataFrame, key: str) -> DataFrame:
    """Aggregate the known ages per key into an array of count, sum and sum of squares."""
    sums = array(*[F.sum(_known_age_power(power)) for power in (0, 1, 2)])
    known_ages = reports.filter(col("known").isNotNull())
    return checkpointed(known_ages.groupBy(key).agg(sums.alias(f"by_{key}")))


def _leave_one_out_sum(sums: Column, power: int) -> Column:
    return coalesce(sums[power] - _known_age_power(power), lit(0))


def _smoothed_mean(sums: Column, prior: Column, prior_weight: int) -> Column:
    return (_leave_one_out_sum(sums, 1) + prior * prior_weight) / (
        _leave_one_out_sum(sums, 0) + prior_weight
    )


def _blend_with_patient_mean(sums: Column, prior: Column) -> Column:
    mean = try_divide(_leave_one_out_sum(sums, 1), _leave_one_out_sum(sums, 0))
    variance = (
        try_divide(_leave_one_out_sum(sums, 2), _leave_one_out_sum(sums, 0))
        - mean * mean
    )
    shrinkage = F.abs(variance) / (F.abs(variance) + AGE_STDDEV_TOLERANCE_YEARS**2)
    return coalesce(mean + shrinkage * (prior - mean), prior)
