"""Queries that build, maintain and audit the star schema."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif, when

from wardflow import filesystem
from wardflow.functions.measures import has_patient
from wardflow.functions.times import WEEK, timestamp_literal
from wardflow.operators.keys import highest_key
from wardflow.plans import (
    erasure,
    facts,
    gold,
    patient_dimension,
    patient_history,
    star_audit,
    star_repair,
    warehouse,
)
from wardflow.plans.department_dimension import MEMBER_KEY, grow_departments
from wardflow.plans.events import latest_admissions
from wardflow.plans.star import DEPARTMENTS, FACTS, PATIENTS, STAR_SCHEMAS, Star
from wardflow.queries.dataset import AS_OF, events, load_star, table, table_path
from wardflow.scratch import new_scratch_path
from wardflow.sources.table_folder import TableFolder, publish_table

_KEY_COLUMNS = ["fact_record_id", "patient_sk", "department_sk"]
_PATIENT_COLUMNS = ["patient_id", "gender", "age"]
_TIME_COLUMNS = ["admission_time", "discharge_time"]
_MEASURE_COLUMNS = ["length_of_stay_hours", "is_currently_admitted"]


def gold_star_build(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a new star schema from all silver events and return facts joined to dimensions."""
    joined_facts = _refresh_star(spark, data_dir, new_scratch_path(spark, "gold"), now)
    stay_columns = [*_TIME_COLUMNS, "admission_date", *_MEASURE_COLUMNS, "bed_id"]
    return joined_facts.select(
        *_KEY_COLUMNS,
        *_PATIENT_COLUMNS,
        *MEMBER_KEY,
        *stay_columns,
        "record_ingestion_timestamp",
    )


def gold_star_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Refresh a star schema seeded with stored patients and return facts joined to dimensions."""
    joined_facts = _refresh_star(
        spark, data_dir, _seed_gold_folder(spark, data_dir, PATIENTS).path, now
    )
    stay_columns = [*_TIME_COLUMNS, *_MEASURE_COLUMNS, "bed_id"]
    return joined_facts.select(
        *_KEY_COLUMNS, *_PATIENT_COLUMNS, "effective_from", *MEMBER_KEY, *stay_columns
    )


def latest_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest admission."""
    return latest_admissions(events(spark, data_dir))


def dim_patient_init(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the initial patient dimension, with one open version per patient in silver."""
    patients = latest_admissions(events(spark, data_dir), "gender", "age")
    initial_versions = patient_dimension.open_versions(patients, now)
    return publish_table(
        initial_versions, new_scratch_path(spark, "patients"), PATIENTS
    )


def dim_patient_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single current version of each patient, which new facts reference."""
    return patient_dimension.current_versions(table(spark, data_dir, PATIENTS))


def patient_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify patients as new, changed or unchanged against the stored dimension."""
    incoming = latest_admissions(
        events(spark, data_dir).filter(has_patient()), "gender", "age"
    )
    return patient_dimension.detect_changes(
        table(spark, data_dir, PATIENTS), incoming
    ).select(
        "patient_id", *patient_dimension.CHANGE_HASHES, "existing_key", "change_type"
    )


def scd2_apply(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Merge the latest patient attributes into the SCD2 dimension and return the written table."""
    tables = _seed_gold_folder(spark, data_dir, PATIENTS)
    existing_dim = tables.read(PATIENTS)
    gold.load_patients(
        latest_admissions(events(spark, data_dir), "gender", "age"), tables, now
    )
    tables.publish()
    return tables.read(PATIENTS).select(
        "surrogate_key",
        _existing_surrogate_key(existing_dim),
        *existing_dim.columns[1:],
    )


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of patient attributes in event time."""
    return patient_history.build_event_time_history(events(spark, data_dir))


def scd2_nightly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient versions that a nightly load at midnight would have produced."""
    versions = patient_history.build_nightly_load_history(events(spark, data_dir))
    return publish_table(
        versions, new_scratch_path(spark, "replay"), "patient_versions"
    )


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored patient versions that violate SCD2 constraints."""
    return patient_history.find_scd2_violations(table(spark, data_dir, PATIENTS))


def scd2_interval_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient dimension with gaps, overlaps and flags repaired, preserving all keys."""
    repaired_dim = patient_history.repair_scd2_intervals(
        table(spark, data_dir, PATIENTS)
    )
    return publish_table(repaired_dim, new_scratch_path(spark, "patients"), PATIENTS)


def dim_department_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new wards into the department dimension and return the written table."""
    existing_dim = table(spark, data_dir, DEPARTMENTS)
    updated_dim = grow_departments(
        existing_dim, latest_admissions(events(spark, data_dir), *MEMBER_KEY)
    )
    published_dim = publish_table(
        updated_dim, new_scratch_path(spark, "departments"), DEPARTMENTS
    )
    return published_dim.select("*", _existing_surrogate_key(existing_dim)).withColumn(
        "is_new", isnull("stored_key")
    )


def surrogate_key_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate consecutive surrogate keys, in ID order, to patients missing from the dimension."""
    return patient_dimension.reserve_keys(
        table(spark, data_dir, PATIENTS), events(spark, data_dir)
    )


def fact_dimension_lookup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build fact rows for the latest admissions, looking up keys in the stored dimensions."""
    star = load_star(spark, data_dir)
    admissions = latest_admissions(
        events(spark, data_dir), *MEMBER_KEY, *_TIME_COLUMNS, "bed_id"
    )
    return facts.fact_rows(admissions, star.patients, star.departments, now).select(
        "patient_id",
        "patient_sk",
        "department_sk",
        *_TIME_COLUMNS,
        "admission_date",
        *_MEASURE_COLUMNS,
        "bed_id",
    )


def fact_incremental_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest admissions into the fact table and return the written facts."""
    has_departments = filesystem.exists(spark, table_path(data_dir, DEPARTMENTS))
    tables = _seed_gold_folder(
        spark, data_dir, *(STAR_SCHEMAS if has_departments else (FACTS, PATIENTS))
    )
    stored_id = when(col("merge_action") != "inserted", col("fact_record_id"))
    stay_columns = [*_TIME_COLUMNS, "bed_id", *_MEASURE_COLUMNS]
    return gold.upsert_facts(events(spark, data_dir), tables, now).select(
        stored_id.alias("stored_fact_id"), "patient_id", "merge_action", *stay_columns
    )


def fact_integrity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts per patient, repair orphaned foreign keys and return the written facts."""
    tables = _seed_gold_folder(spark, data_dir, *STAR_SCHEMAS)
    unknown_keys = dict(zip(_KEY_COLUMNS[1:], star_repair.repair_facts(tables)))
    known_key_columns = [
        nullif(column, lit(unknown_key)).alias(f"known_{column}")
        for column, unknown_key in unknown_keys.items()
    ]
    repaired_star = Star(tables.read)
    return repaired_star.with_patient(repaired_star.facts).select(
        "fact_record_id",
        "patient_id",
        *unknown_keys,
        *known_key_columns,
        *_TIME_COLUMNS,
        *_MEASURE_COLUMNS,
        "bed_id",
    )


def patient_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers without the patients in the partner feed and return the erasure receipt."""
    layers = erasure.LayerPaths(
        bronze=table_path(data_dir, "bronze_events"),
        silver=table_path(data_dir, "patient_events"),
        gold=_seed_gold_folder(spark, data_dir, PATIENTS, FACTS).path,
    )
    requests = table(spark, data_dir, "partner_events")
    output_tables = erasure.erase_patients(
        requests, layers, new_scratch_path(spark, "erased")
    )
    return output_tables.read(erasure.ERASURE_RECEIPT).withColumn(
        "row_id", col("row_id").cast("long")
    )


def fact_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the patient version that was valid at admission time."""
    return facts.versions_at_admission(load_star(spark, data_dir))


def warehouse_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the gold tables in SQL with their declared schemas and profile every column."""
    Star.from_paths(
        spark, {name: table_path(data_dir, name) for name in STAR_SCHEMAS}
    ).register()
    return star_audit.profile_columns(Star(spark.table))


def warehouse_catalog_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Refresh the warehouse for last week, then today, reading the views from another session."""
    root = new_scratch_path(spark, "warehouse")
    schema = f"gold_{uuid4().hex}"
    reader_session = spark.newSession()
    silver_path = table_path(data_dir, "patient_events")
    for run_time, arrived_before in ((now - WEEK, now - WEEK), (now, None)):
        warehouse.refresh_warehouse(
            spark,
            silver_path,
            f"{root}/gold",
            schema,
            "parquet",
            run_time,
            arrived_before,
        )
        view_snapshot = warehouse.read_views(reader_session, schema).select(
            timestamp_literal(run_time).alias("run_time"), "*"
        )
        view_snapshot.write.parquet(f"{root}/seen", mode="append")
    return spark.read.parquet(f"{root}/seen")


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the three gold tables."""
    return load_star(spark, data_dir).row_counts()


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's row counts and the number of violations per integrity check."""
    return star_audit.check_integrity(load_star(spark, data_dir))


def gold_snapshot_diff(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish snapshots for last week and today, and list the patients whose admission changed."""
    folder = new_scratch_path(spark, "snapshots")
    all_events = events(spark, data_dir)
    events_before_cutoff = all_events.filter(
        col("ingested_at") < timestamp_literal(now - WEEK)
    )
    previous_version = gold.publish_latest_admissions(events_before_cutoff, folder)
    current_version = gold.publish_latest_admissions(all_events, folder)
    return gold.compare_snapshots(spark, folder, previous_version, current_version)


def silver_to_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the department views, accounting for dropped rows per hospital."""
    return star_audit.reconcile_with_views(events(spark, data_dir))


def _seed_gold_folder(spark: SparkSession, data_dir: str, *names: str) -> TableFolder:
    """Create a gold folder seeded with the named tables in ``data_dir``, without copying them."""
    tables = TableFolder(spark, new_scratch_path(spark, "gold"))
    for name in names:
        tables.adopt(name, table_path(data_dir, name))
    tables.publish()
    return tables


def _refresh_star(
    spark: SparkSession, data_dir: str, folder: str, now: datetime
) -> DataFrame:
    gold.refresh_star(spark, table_path(data_dir, "patient_events"), folder, now)
    return Star.from_gold(spark, folder).joined("left")


def _existing_surrogate_key(existing_dim: DataFrame) -> Column:
    """Return the key for rows in ``existing_dim``, or null for new rows, which have higher keys."""
    key = col("surrogate_key")
    return when(key <= highest_key(existing_dim), key).alias("stored_key")
