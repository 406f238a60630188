"""Business definitions over admission columns, shared by all jobs."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from wardflow.functions.times import SECOND, timestamp_literal, time_bucket_index

MAX_AGE = 100
OVERSTAY_HOURS = 50
SECONDS_PER_HOUR = 3600.0


def stay_seconds() -> Column:
    """Return discharge minus admission, each truncated to seconds. May be negative or null."""
    return time_bucket_index(col("discharge_time"), SECOND) - time_bucket_index(
        col("admission_time"), SECOND
    )


def stay_hours() -> Column:
    return stay_seconds() / SECONDS_PER_HOUR


def is_admitted(now: datetime) -> Column:
    """Check whether the discharge time is after ``now``; false if it is null."""
    return coalesce(col("discharge_time") > timestamp_literal(now), lit(False))


def has_patient() -> Column:
    return col("patient_id").isNotNull()


def has_ward() -> Column:
    return col("hospital_id").isNotNull() & col("department").isNotNull()


def has_bed() -> Column:
    return col("hospital_id").isNotNull() & col("bed_id").isNotNull()


def plausible_age() -> Column:
    """Return the age if it is between 1 and 100, otherwise null."""
    return when(col("age").between(1, MAX_AGE), col("age"))


def age_band(years: int = 10) -> Column:
    """Return the lower bound of the age band, or null if the age is implausible."""
    return plausible_age() - col("age") % years


def tracked_attributes() -> Column:
    """Concatenate gender and age for change detection. A change creates a new patient version.

    Nulls are encoded as ``NA``, so a null gender and the literal gender ``NA`` compare equal.
    """
    values = [
        coalesce(col(name).cast("string"), lit("NA")) for name in ("gender", "age")
    ]
    return concat_ws("||", *values)
