"""Disclosure control: k-anonymous patient counts for release outside the hospital."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, struct, when

from wardflow.functions.measures import age_band, has_patient
from wardflow.functions.times import month_of
from wardflow.plans.events import latest_admissions
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

MIN_GROUP_SIZE = 10

# Grouping columns, in the order they are suppressed for undersized groups.
QUASI_IDENTIFIERS = [
    "hospital_id",
    "admission_month",
    "gender",
    "age_band",
    "department",
]


def compute_k_anonymous_counts(
    events_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count patients by their latest admission's ``QUASI_IDENTIFIERS``, enforcing k-anonymity.

    Groups below ``min_group_size`` are not dropped. Their quasi-identifiers are suppressed one at
    a time, merging matching groups, until they are large enough or fully suppressed. ``withheld``
    is the number of suppressed columns. A residual group that is still too small is merged with
    the smallest other group. Every patient is therefore counted exactly once, unless the total is
    too small to publish at all.
    """
    groups_df = (
        latest_admissions(events_df.filter(has_patient()), *WARD_KEY, "gender", "age")
        .withColumns(
            {"admission_month": month_of("admission_time"), "age_band": age_band()}
        )
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(count("*").alias("patient_count"), lit(0).alias("withheld"))
    )
    group_size = F.sum("patient_count").over(
        Window.partitionBy("withheld", *QUASI_IDENTIFIERS)
    )
    is_small = col("is_small")
    for column in QUASI_IDENTIFIERS:
        groups_df = groups_df.withColumn(
            "is_small", group_size < min_group_size
        ).withColumns(
            {
                column: when(~is_small, col(column)),
                "withheld": col("withheld") + is_small.cast("int"),
            }
        )
    groups_df = _apply_secondary_suppression(
        checkpointed(_merge_groups(groups_df)), min_group_size
    )
    return groups_df.filter(col("patient_count") >= min_group_size)


def _apply_secondary_suppression(
    groups_df: DataFrame, min_group_size: int
) -> DataFrame:
    sort_key = struct("patient_count", "withheld", *QUASI_IDENTIFIERS)
    meets_min_size = col("patient_count") >= min_group_size
    donor_key = groups_df.agg(
        when(~every(meets_min_size), F.min(when(meets_min_size, sort_key)))
    ).scalar()
    is_donor = col("is_donor")
    return _merge_groups(
        groups_df.withColumn("is_donor", sort_key.eqNullSafe(donor_key))
        .withColumns(
            {column: when(~is_donor, col(column)) for column in QUASI_IDENTIFIERS}
        )
        .withColumn(
            "withheld",
            when(is_donor, len(QUASI_IDENTIFIERS)).otherwise(col("withheld")),
        )
    )


def _merge_groups(groups_df: DataFrame) -> DataFrame:
    return groups_df.groupBy("withheld", *QUASI_IDENTIFIERS).agg(
        F.sum("patient_count").alias("patient_count")
    )
