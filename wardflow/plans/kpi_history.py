"""Reconstruct historical dashboard KPIs, which are lost when a gold run overwrites the facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from wardflow.functions.measures import OVERSTAY_HOURS, has_ward, stay_hours
from wardflow.functions.times import (
    DAY,
    MICROSECOND,
    day_of,
    truncate_time,
    timestamp_literal,
)
from wardflow.operators.calendar import fill_missing_days
from wardflow.plans.events import latest_admissions_per_night, patient_night_window
from wardflow.schemas import WARD_KEY

_COUNT_COLUMNS = ["patient_count", "admitted_count", "overstay_count"]


def compute_nightly_kpis(events: DataFrame, now: datetime) -> DataFrame:
    """Compute each department's counts as if the gold job had run every midnight up to ``now``.

    An admission counts from the night it becomes its patient's latest until it is superseded.
    It emits a delta at each end, so a running sum computes all nights in a single pass.
    """
    night, until = col("night"), col("until")
    superseded_at = coalesce(
        lead(night).over(patient_night_window()),
        truncate_time(timestamp_literal(now), DAY) + DAY,
    )
    discharge_night = truncate_time(col("discharge_time") - MICROSECOND, DAY) + DAY
    overstay = when(stay_hours() > OVERSTAY_HOURS, 1).otherwise(0)
    deltas = array(
        _count_delta(night, patient_count=1, admitted_count=1, overstay_count=overstay),
        _count_delta(least(greatest(night, discharge_night), until), admitted_count=-1),
        _count_delta(until, patient_count=-1, overstay_count=-overstay),
    )
    daily_deltas = (
        latest_admissions_per_night(events, *WARD_KEY, "discharge_time")
        .filter(night <= timestamp_literal(now))
        .withColumn("until", superseded_at)
        .filter(has_ward())
        .select("department", inline(deltas))
        .groupBy("department", day_of("night").alias("report_date"))
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    department_window = Window.partitionBy("department").orderBy("report_date")
    return (
        fill_missing_days(daily_deltas, ["department"], "report_date")
        .withColumns(
            {name: F.sum(name).over(department_window) for name in _COUNT_COLUMNS}
        )
        .filter(col("patient_count") > 0)
    )


def _count_delta(night: Column, **deltas: int | Column) -> Column:
    counts = [lit(deltas.get(name, 0)).alias(name) for name in _COUNT_COLUMNS]
    return struct(night.alias("night"), *counts)
