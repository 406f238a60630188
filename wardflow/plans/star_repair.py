"""Repair the foreign keys of stored facts so that the views count each patient exactly once."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wardflow.functions.times import timestamp_literal
from wardflow.operators.align import align_to_schema
from wardflow.operators.joins import broadcast_if_small, join_salted
from wardflow.plans.patient_dimension import current_keys
from wardflow.plans.silver_table import require_complete
from wardflow.plans.star import DEPARTMENTS, FACTS, PATIENTS, STAR_SCHEMAS
from wardflow.scratch import checkpointed
from wardflow.sources.table_folder import TableFolder

REMOVED_FACTS = "removed_facts"

# Label shown in the views for a fact with no matching patient or department.
UNKNOWN_MEMBER_LABEL = "(unknown)"


def repair_facts(tables: TableFolder) -> tuple[int, int]:
    """Repair and publish the star schema, and return the unknown patient and department keys.

    Facts are deduplicated to each patient's latest admission, which references the current
    patient version. The rest are appended to ``REMOVED_FACTS``. Orphaned foreign keys are
    replaced with the dimension's unknown member key. Existing dimension rows are not modified,
    and the repair is idempotent.
    """
    scd2_values = {
        "effective_from": timestamp_literal(datetime(1970, 1, 1)),
        "is_current": lit(True),
    }
    unknown_patient_sk = _get_or_create_unknown_member(
        tables, PATIENTS, "gender", scd2_values
    )
    unknown_department_sk = _get_or_create_unknown_member(
        tables, DEPARTMENTS, "department", {}
    )
    stored_facts = tables.read(FACTS)
    flagged_facts = checkpointed(
        _resolve_and_flag_facts(
            stored_facts, tables.read(PATIENTS), tables.read(DEPARTMENTS)
        )
    )

    repaired_keys = {
        "patient_sk": coalesce("known_patient_sk", lit(unknown_patient_sk)),
        "department_sk": coalesce("known_department_sk", lit(unknown_department_sk)),
    }
    retained_facts = tables.replace(
        FACTS,
        flagged_facts.filter("stays")
        .withColumns(repaired_keys)
        .select(stored_facts.columns),
    )
    removed_facts = flagged_facts.filter("NOT stays").select(stored_facts.columns)
    tables.append(REMOVED_FACTS, removed_facts)
    require_complete(
        stored_facts.count(), retained_facts.count() + removed_facts.count()
    )
    tables.publish()
    return unknown_patient_sk, unknown_department_sk


def _get_or_create_unknown_member(
    tables: TableFolder, name: str, label_column: str, values: dict[str, Column]
) -> int:
    """Return the unknown member's key, inserting it with a new lowest negative key if missing."""
    key = col("surrogate_key")
    is_unknown = (key < 0) & (col(label_column) == UNKNOWN_MEMBER_LABEL)
    existing_key, min_key = (
        tables.read(name).agg(F.min(when(is_unknown, key)), F.min(key)).first()
    )
    if existing_key is not None:
        return existing_key
    new_key = min(min_key or 0, 0) - 1
    values = values | {
        "surrogate_key": lit(new_key),
        label_column: lit(UNKNOWN_MEMBER_LABEL),
    }
    member = tables.spark.range(1, numPartitions=1).withColumns(values)
    tables.append(name, align_to_schema(member, STAR_SCHEMAS[name]))
    return new_key


def _resolve_and_flag_facts(
    facts: DataFrame, patients: DataFrame, departments: DataFrame
) -> DataFrame:
    """Resolve each fact's dimension keys where possible, and flag rows to retain in ``stays``."""
    versions = patients.select(col("surrogate_key").alias("version"), "patient_id")
    versions_with_current_key = join_salted(
        versions, current_keys(patients), ["patient_id"], "version", "left"
    )
    patient_lookup = versions_with_current_key.select(
        col("version").alias("patient_sk"),
        col("patient_id").alias("owner"),
        coalesce("patient_sk", "version").alias("known_patient_sk"),
    )
    department_lookup = departments.select("surrogate_key", "surrogate_key")
    department_lookup = broadcast_if_small(
        department_lookup.toDF("department_sk", "known_department_sk")
    )
    patient_facts = checkpointed(
        join_salted(facts, patient_lookup, ["patient_sk"], "fact_record_id", "left")
    )
    latest_fact_id = F.max(struct("admission_time", "fact_record_id"))[
        "fact_record_id"
    ].alias("winner")
    latest_per_patient = patient_facts.groupBy("owner").agg(latest_fact_id)
    facts_with_latest = join_salted(
        patient_facts, latest_per_patient, ["owner"], "fact_record_id", "left"
    )
    is_retained = col("owner").isNull() | (col("fact_record_id") == col("winner"))
    return facts_with_latest.withColumn("stays", is_retained).join(
        department_lookup, "department_sk", "left"
    )
