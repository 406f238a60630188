"""Recent admissions, corrected for reporting delay.

Late-arriving reports cause the most recent days to be undercounted. Historical data gives the
fraction of a day's admissions reported at each lag. The unreported fraction is imputed from a
blend of the day's own level and the hospital's baseline, weighted by the day's completeness.
This is Benktander's method of loss reserving.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from wardflow.functions.times import day_of
from wardflow.plans.events import first_stay_reports


def nowcast_admissions(events: DataFrame, today: date, days: int = 14) -> DataFrame:
    """Return reported and estimated daily admissions per hospital for the last ``days`` days.

    Only events ingested before ``today`` are used, so a past date gives a leakage-free backtest.
    All older stays contribute to ``completeness``, regardless of reporting delay. For a hospital
    with no older stays, the estimate equals the reported count.
    """
    admission_date = day_of("admission_time")
    report_date = day_of("ingested_at")
    days_elapsed = datediff(lit(today), admission_date) - 1
    delay = greatest(datediff(report_date, admission_date), lit(0))
    is_historical = days_elapsed >= days
    # The lag is the reporting delay for historical stays and the elapsed days for recent ones.
    counts_df = (
        first_stay_reports(events.filter(report_date < today), "hospital_id")
        .filter(days_elapsed >= 0)
        .groupBy(
            "hospital_id",
            when(is_historical, delay).otherwise(days_elapsed).alias("lag"),
        )
        .agg(array(count_if(is_historical), count_if(~is_historical)).alias("counts"))
    )
    historical, reported = (
        zeroifnull(try_element_at("by_lag", "lag")[i]) for i in (0, 1)
    )
    hospital_window = Window.partitionBy("hospital_id")
    completeness = col("completeness")
    cumulative_count = F.sum(historical).over(hospital_window.orderBy("lag"))
    baseline = try_divide(
        F.sum(reported).over(hospital_window), F.sum(completeness).over(hospital_window)
    )
    level = reported + (1 - completeness) * baseline
    return (
        counts_df.groupBy("hospital_id")
        .agg(
            map_from_entries(collect_list(struct("lag", "counts"))).alias("by_lag"),
            F.sum(col("counts")[0]).alias("all_older"),
        )
        .withColumn("lag", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("completeness", try_divide(cumulative_count, "all_older"))
        .select(
            "hospital_id",
            date_sub(lit(today), col("lag") + 1).alias("admission_date"),
            reported.alias("reported_admissions"),
            completeness,
            (reported + zeroifnull((1 - completeness) * level)).alias(
                "estimated_admissions"
            ),
        )
    )
