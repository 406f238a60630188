"""Standardise patient ids, genders and departments to a canonical spelling.

Silver stores text as received, so "ICU" and "icu" appear as two departments on the dashboard and
a padded id as a second patient. Standardising the events before a gold run merges these variants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collate,
    count,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    trim,
)

from wardflow.operators.joins import broadcast_if_small
from wardflow.scratch import checkpointed

LABEL_COLUMNS = ["gender", "department"]

# Compares text ignoring case, accents and Unicode normalisation form.
_CI_AI_COLLATION = "UNICODE_CI_AI"


def label_spellings(events: DataFrame) -> DataFrame:
    """List each gender and department ``spelling`` with its ``event_count`` and ``standard``.

    Variants that differ only in case, accents or surrounding spaces map to the most frequent one
    as their standard. A blank label is treated as missing, so its standard is null.
    """
    trimmed = trim("spelling")
    variant_window = Window.partitionBy(
        "column_name", collate(trimmed, _CI_AI_COLLATION)
    )
    most_frequent = min_by(trimmed, struct(-col("event_count"), "spelling")).over(
        variant_window
    )
    return (
        events.unpivot([], LABEL_COLUMNS, "column_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("event_count"))
        .withColumn("standard", nullif(most_frequent, lit("")))
    )


def standardise(events: DataFrame) -> DataFrame:
    """Replace labels with their standard spelling, and trim and lowercase patient ids."""
    spellings = checkpointed(label_spellings(events))
    df = events.withColumn("patient_id", nullif(lower(trim("patient_id")), lit("")))
    for column in LABEL_COLUMNS:
        lookup = spellings.filter(col("column_name") == column).select(
            col("spelling").alias(column), "standard"
        )
        df = df.join(broadcast_if_small(lookup), column, "left")
        df = df.drop(column).withColumnRenamed("standard", column)
    return df.select(*events.columns)
