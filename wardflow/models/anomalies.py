"""Anomaly scores for stays whose values are individually valid but unlikely in combination.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012) computed per department:
an age of 85 is normal in Cardiology but almost certainly a data entry error in Pediatrics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    lit,
    log2,
    struct,
    weekday,
    when,
)

from wardflow.functions.measures import age_band, stay_hours
from wardflow.functions.times import day_of
from wardflow.operators.joins import broadcast_if_small, join_null_safe
from wardflow.plans.events import STAY_KEY, latest_stay_reports
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed


def score_stays(events: DataFrame) -> DataFrame:
    """Return every stay with its ``anomaly_score`` in bits and its top contributing feature.

    Each feature adds log2 of the ratio between the department's largest bin count and the count
    of the stay's bin, so a stay in the most common bin of every feature scores 0. Missing values
    add nothing, because the rule-based checks already catch them.
    """
    hours = col("length_of_stay_hours")
    is_weekend = (weekday(day_of("admission_time")) >= 5).cast("int")
    feature_bins = {
        "age": age_band(),
        "length": when(hours <= 0, -1).otherwise(floor(2 * log2(1 + hours))),
        "timing": 24 * is_weekend + floor(hour("admission_time") / 4) * 4,
    }
    cell_key = ["department", *[f"{feature}_class" for feature in feature_bins]]
    binned_stays = checkpointed(
        latest_stay_reports(events, *WARD_KEY, "age")
        .withColumn("length_of_stay_hours", stay_hours())
        .withColumns(
            {f"{feature}_class": bin_expr for feature, bin_expr in feature_bins.items()}
        )
    )

    histogram = binned_stays.groupBy(*cell_key).count()
    for feature in feature_bins:
        histogram = _with_surprisal(histogram, feature)
    score = sum(col(f"{feature}_bits") for feature in feature_bins)
    scored = histogram.select(
        *cell_key,
        score.alias("anomaly_score"),
        when(score > 0, _top_contributing_feature(list(feature_bins))).alias(
            "main_reason"
        ),
    )
    return join_null_safe(
        binned_stays, broadcast_if_small(checkpointed(scored)), cell_key
    ).select(
        "event_id", *STAY_KEY, *WARD_KEY, "age", hours, "anomaly_score", "main_reason"
    )


def _with_surprisal(histogram: DataFrame, feature: str) -> DataFrame:
    """Add the feature's surprisal in bits, relative to the department's most common bin.

    Window partitions stay small: a department of any size has at most a few thousand cells.
    """
    bin_count = F.sum("count").over(
        Window.partitionBy("department", f"{feature}_class")
    )
    max_bin_count = F.max("alike").over(Window.partitionBy("department"))
    with_counts = histogram.withColumn(
        "alike", when(col(f"{feature}_class").isNotNull(), bin_count)
    )
    surprisal = coalesce(log2(max_bin_count / col("alike")), lit(0.0))
    return with_counts.withColumn(f"{feature}_bits", surprisal)


def _top_contributing_feature(features: list[str]) -> Column:
    contributions = [
        struct(col(f"{feature}_bits").alias("bits"), lit(feature).alias("trait"))
        for feature in features
    ]
    return greatest(*contributions)["trait"]
