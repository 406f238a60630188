"""Data quality checks for a loaded star schema. They report findings and never fail a run."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from wardflow.functions.measures import has_patient, has_ward
from wardflow.plans.events import latest_admissions
from wardflow.plans.star import STAR_SCHEMAS, Star

# Maximum lengths, in characters, that the warehouse declares for its string columns.
MAX_STRING_LENGTHS = {"patient_id": 50, "gender": 10, "department": 200}


def profile_columns(star: Star) -> DataFrame:
    """Count the rows, nulls and values too long to load for every column of the star schema."""
    profiles = [_profile_table(name, star.table(name)) for name in STAR_SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)


def check_integrity(star: Star) -> DataFrame:
    """Return table row counts and the violation count of each rule, as one row per check.

    Facts are aggregated by key before joining to a dimension, so both joins are one-to-one.
    """
    by_version = _count_facts_by(star, "patient_sk", star.patients)
    by_patient = by_version.groupBy("patient_id").agg(
        F.count("is_member").alias("versions"),
        count_if("is_current").alias("current_versions"),
        F.sum("facts").alias("facts"),
        F.sum("unkeyed").alias("unkeyed"),
        F.sum("orphans").alias("orphans"),
        F.sum(when(~col("is_current"), col("facts"))).alias("outdated"),
    )
    patient_checks = _run_checks(
        by_patient,
        patient_rows=F.sum("versions"),
        null_patient_sk=F.sum("unkeyed"),
        orphan_patient_sk=F.sum("orphans"),
        closed_patient_sk=F.sum("outdated"),
        no_current_version=count_if(has_patient() & (col("current_versions") == 0)),
        many_current_versions=count_if(has_patient() & (col("current_versions") > 1)),
        many_facts=count_if(has_patient() & (col("facts") > 1)),
    )
    ward_checks = _run_checks(
        _count_facts_by(star, "department_sk", star.departments),
        department_rows=F.count("is_member"),
        fact_rows=F.sum("facts"),
        null_department_sk=F.sum("unkeyed"),
        orphan_department_sk=F.sum("orphans"),
        negative_stay=F.sum("negative_stays"),
    )
    return patient_checks.unionByName(ward_checks)


def reconcile_with_views(events: DataFrame) -> DataFrame:
    """Reconcile silver event counts with the department views, per hospital.

    Each event is counted as one of ``no_patient``, ``superseded``, ``no_ward`` or ``reported``.
    """
    received_counts = events.groupBy("hospital_id").agg(
        F.count("*").alias("event_count"), count_if(~has_patient()).alias("no_patient")
    )
    latest_counts = (
        latest_admissions(events.filter(has_patient()), "hospital_id", "department")
        .groupBy("hospital_id")
        .agg(
            count_if(~has_ward()).alias("no_ward"),
            count_if(has_ward()).alias("reported"),
        )
    )
    count_columns = ["event_count", "no_patient", "no_ward", "reported"]
    superseded = (
        col("event_count") - col("no_patient") - col("no_ward") - col("reported")
    )
    return (
        received_counts.unionByName(latest_counts, allowMissingColumns=True)
        .groupBy("hospital_id")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
        .withColumn("superseded", superseded)
        .select(
            "hospital_id",
            "event_count",
            "no_patient",
            "superseded",
            "no_ward",
            "reported",
        )
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    def profile_column(column: str) -> Column:
        max_length = MAX_STRING_LENGTHS.get(column)
        too_long_count = (
            count_if(length(column) > max_length) if max_length else lit(0).cast("long")
        )
        return struct(
            lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            too_long_count.alias("too_long_count"),
        )

    profiles = df.agg(array(*map(profile_column, df.columns)).alias("profiles"))
    return profiles.select(lit(name).alias("table_name"), inline("profiles"))


def _count_facts_by(star: Star, foreign_key: str, dimension: DataFrame) -> DataFrame:
    """Return fact counts for each key present in either the fact table or the dimension."""
    fact_counts = star.facts.groupBy(col(foreign_key).alias("surrogate_key")).agg(
        F.count("*").alias("facts"),
        count_if(col("length_of_stay_hours") < 0).alias("negative_stays"),
    )
    members = dimension.withColumn("is_member", lit(True))
    has_key = col("surrogate_key").isNotNull()
    return fact_counts.join(members, "surrogate_key", "full").withColumns(
        {
            "unkeyed": when(~has_key, col("facts")),
            "orphans": when(has_key & col("is_member").isNull(), col("facts")),
        }
    )


def _run_checks(df: DataFrame, **checks: Column) -> DataFrame:
    findings = [
        struct(
            lit(name).alias("check_name"), coalesce(count, lit(0)).alias("row_count")
        )
        for name, count in checks.items()
    ]
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))
