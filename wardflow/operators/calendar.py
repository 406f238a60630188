"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a zero-filled row for each missing date between a key's first and last date.

    ``daily_df`` has one row per key and date, so window partitions are bounded by the date range.
    """
    count_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        daily_df.withColumn(
            "_days_covered", coalesce(datediff(next_date, date_col), lit(1))
        )
        .withColumn("_offset", explode(sequence(lit(0), col("_days_covered") - 1)))
        .select(
            *keys,
            date_add(date_col, "_offset").alias(date_col),
            *[
                when(col("_offset") == 0, col(c)).otherwise(0).alias(c)
                for c in count_cols
            ],
        )
    )
