"""Patient journey analytics across consecutive stays: transfers, readmissions and episodes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wardflow.functions.measures import stay_hours
from wardflow.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    microseconds_to_units,
    timestamp_literal,
)
from wardflow.operators.ordering import (
    lead_struct,
    max_before,
    lag_struct,
    count_before,
)
from wardflow.plans.events import (
    STAY_KEY,
    has_positive_duration,
    build_patient_timelines,
)
from wardflow.schemas import WARD_KEY

# An admission within this time of a discharge is a transfer; a later one is a readmission.
MAX_TRANSFER_GAP = timedelta(hours=6)
READMISSION_WINDOW = timedelta(days=30)


def is_transfer(discharge: Column, next_admission: Column) -> Column:
    return next_admission.between(discharge, discharge + MAX_TRANSFER_GAP)


def is_readmission(
    discharge: Column, next_admission: Column, within: timedelta = READMISSION_WINDOW
) -> Column:
    """Check for a non-transfer admission within the window; false if either time is null."""
    readmitted = (next_admission > discharge + MAX_TRANSFER_GAP) & (
        next_admission <= discharge + within
    )
    return coalesce(readmitted, lit(False))


def build_stay_table(events: DataFrame) -> DataFrame:
    """Return one row per stay with its report count, per-patient sequence number and length."""
    timelines, stays = build_patient_timelines(
        events, *WARD_KEY, "bed_id", report_count=count("*")
    )
    sequenced_stays = timelines.scan(
        stays, earlier=count_before(), next_stay=lead_struct("admission_time")
    )
    return sequenced_stays.select(
        *STAY_KEY,
        "event_id",
        *WARD_KEY,
        "bed_id",
        "discharge_time",
        "report_count",
        (col("earlier") + 1).alias("stay_number"),
        col("next_stay").isNull().alias("is_latest"),
        stay_hours().alias("length_of_stay_hours"),
    )


def compute_readmission_rates(
    events: DataFrame, now: datetime, within: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Compute the fraction of each ward's discharges followed by a readmission to any hospital.

    Discharges too recent to have a complete follow-up window are excluded.
    """
    discharge = col("discharge_time")
    readmitted = is_readmission(discharge, col("next_stay.admission_time"), within)
    timelines, stays = build_patient_timelines(events, *WARD_KEY)
    return (
        timelines.scan(stays, next_stay=lead_struct("admission_time"))
        .filter(
            has_positive_duration() & (discharge <= timestamp_literal(now - within))
        )
        .groupBy(*WARD_KEY)
        .agg(count("*").alias("discharges"), count_if(readmitted).alias("readmissions"))
        .withColumn("readmission_rate", col("readmissions") / col("discharges"))
    )


def care_episodes(events: DataFrame) -> DataFrame:
    """Merge each patient's overlapping and back-to-back stays into episodes of care."""
    admission = col("admission_time")
    timelines, stays = build_patient_timelines(events, *WARD_KEY)
    with_prior_discharge = timelines.scan(
        stays.filter(has_positive_duration()),
        in_care_until=max_before(col("discharge_time")),
    )
    continues_episode = admission <= col("in_care_until") + MAX_TRANSFER_GAP
    new_episode_start = when(continues_episode, None).otherwise(admission)
    return (
        timelines.scan(
            with_prior_discharge, earlier_start=max_before(new_episode_start)
        )
        .groupBy(
            "patient_id",
            coalesce(new_episode_start, "earlier_start").alias("episode_start"),
        )
        .agg(
            F.max("discharge_time").alias("episode_end"),
            count("*").alias("stay_count"),
            count_distinct("hospital_id").alias("hospital_count"),
            min_by("department", admission).alias("first_department"),
            max_by("department", admission).alias("last_department"),
        )
    )


def overlapping_stays(events: DataFrame) -> DataFrame:
    """Find stays that overlap a patient's earlier stays, paired with the latest-ending one.

    Within a hospital, an overlap is usually a transfer whose discharge was never corrected.
    Across hospitals, it suggests that two people share a patient ID.
    """
    latest_ending_stay = max_before(struct("discharge_time", "event_id", "hospital_id"))
    admission = col("admission_time")
    other_discharge = col("other.discharge_time")
    overlap = elapsed(admission, least("discharge_time", other_discharge))
    timelines, stays = build_patient_timelines(events, "hospital_id")
    return (
        timelines.scan(stays.filter(has_positive_duration()), other=latest_ending_stay)
        .filter(admission < other_discharge)
        .select(
            "event_id",
            *STAY_KEY,
            "hospital_id",
            col("other.event_id").alias("other_event_id"),
            col("other.hospital_id").alias("other_hospital_id"),
            microseconds_to_units(overlap, HOUR).alias("overlap_hours"),
        )
    )


def build_transfer_matrix(events: DataFrame) -> DataFrame:
    """Compute transfer counts and mean wait times by source and destination department."""
    discharge = col("discharge_time")
    next_admission = col("next_stay.admission_time")
    changes_hospital = col("hospital_id") != col("next_stay.hospital_id")
    total_outbound = F.sum(count("*")).over(Window.partitionBy("from_department"))
    timelines, stays = build_patient_timelines(events, *WARD_KEY)
    return (
        timelines.scan(
            stays.filter(has_positive_duration()),
            next_stay=lead_struct("admission_time", *WARD_KEY),
        )
        .filter(is_transfer(discharge, next_admission))
        .withColumns(
            {
                "from_department": col("department"),
                "to_department": col("next_stay.department"),
            }
        )
        .groupBy("from_department", "to_department")
        .agg(
            count("*").alias("transfers"),
            count_if(changes_hospital).alias("between_hospitals"),
            (count("*") / total_outbound).alias("share"),
            microseconds_to_units(
                avg(elapsed(discharge, next_admission)), MINUTE
            ).alias("mean_wait_minutes"),
        )
    )


def find_transfer_pathways(events: DataFrame) -> DataFrame:
    """Aggregate the three-department pathways formed by two consecutive transfers.

    A pathway that returns to its origin is a bounce-back, such as from intensive care to
    a ward and back, and suggests that the patient was transferred too early.
    """
    timelines, stays = build_patient_timelines(events, "department")
    with_adjacent_stays = timelines.scan(
        stays.filter(has_positive_duration()),
        before=lag_struct("discharge_time", "department"),
        after=lead_struct("admission_time", "department"),
    )
    origin = col("from_department")
    is_bounce_back = (origin == col("to_department")) & (
        origin != col("via_department")
    )
    return (
        with_adjacent_stays.filter(
            is_transfer(col("before.discharge_time"), col("admission_time"))
        )
        .filter(is_transfer(col("discharge_time"), col("after.admission_time")))
        .groupBy(
            col("before.department").alias("from_department"),
            col("department").alias("via_department"),
            col("after.department").alias("to_department"),
        )
        .agg(count("*").alias("stay_count"), avg(stay_hours()).alias("mean_hours"))
        .withColumn("is_bounce_back", coalesce(is_bounce_back, lit(False)))
    )
