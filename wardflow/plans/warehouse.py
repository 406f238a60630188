"""Register gold tables in the catalog so any session can query them by name without copying data.

The three tables are external, with one partition per folder of a published version. Spark
fetches partitions from the catalog on every query, so other sessions need no refresh. The views
read only the version stored in the single-row ``served_version`` table. That pointer is updated
atomically, so the views always read a complete snapshot of the star schema.
"""

from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardflow import filesystem
from wardflow.functions.measures import OVERSTAY_HOURS
from wardflow.plans.gold import refresh_star
from wardflow.plans.kpis import VIEW_PREFIX
from wardflow.plans.star import DEPARTMENTS, FACTS, PATIENTS, STAR_SCHEMAS
from wardflow.sources.table_folder import TableFolder
from wardflow.sources.tables import FILE_FORMATS

SERVED_VERSION = "served_version"

_ADMITTED_COUNT_SQL = "count_if(is_currently_admitted)"
_AVG_DURATION_SQL = "avg(length_of_stay_hours) AS avg_treatment_duration"

# SQL equivalents of ``kpis.VIEWS``, since persistent views must be defined in SQL.
VIEW_SQL = {
    "bed_occupancy": (
        "SELECT gender, try_divide(100 * count_if(is_currently_admitted AND bed_id IS NOT NULL),"
        " count(bed_id)) AS bed_occupancy_percent FROM {patient_facts}"
    ),
    "bed_turnover_rate": (
        "SELECT gender, try_divide(count(*), count(DISTINCT bed_id)) AS bed_turnover_rate"
        " FROM {patient_facts}"
    ),
    "patient_demographics": f"SELECT gender, {_ADMITTED_COUNT_SQL} AS total_patients FROM {{patient_facts}}",
    "avg_treatment_duration": f"SELECT department, gender, {_AVG_DURATION_SQL} FROM {{ward_facts}}",
    "patient_volume_trend": (
        "SELECT admission_date, gender, count(*) AS patient_count FROM {patient_facts}"
    ),
    "department_inflow": (
        f"SELECT department, gender, {_ADMITTED_COUNT_SQL} AS patient_count FROM {{ward_facts}}"
    ),
    "overstay_patients": (
        "SELECT department, gender, count(*) AS overstay_count FROM {ward_facts}"
        f" WHERE length_of_stay_hours > {OVERSTAY_HOURS}"
    ),
    "treatment_duration_summary": f"SELECT department, gender, {_AVG_DURATION_SQL} FROM {{ward_facts}}",
}


def refresh_warehouse(
    spark: SparkSession,
    silver: str,
    gold: str,
    schema: str,
    table_format: str,
    now: datetime,
    arrived_before: datetime | None = None,
) -> dict[str, int]:
    """Refresh gold in ``table_format``, register it in ``schema`` and return its row counts."""
    counts = refresh_star(
        spark,
        silver,
        gold,
        now,
        gold_format=table_format,
        arrived_before=arrived_before,
    )
    serve(TableFolder(spark, gold), schema)
    return counts


def serve(tables: TableFolder, schema: str) -> None:
    """Point the tables and views in ``schema`` at this gold version, creating any missing ones.

    Only the catalog changes, and an interrupted call can be safely retried.
    """
    spark = tables.spark
    root = filesystem.qualify_path(tables.spark, tables.path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION ?", [f"{root}/_catalog"])
    for name in STAR_SCHEMAS:
        _add_partitions(tables, name, f"{schema}.{name}")
    _switch_version(
        spark, f"{schema}.{SERVED_VERSION}", f"{root}/{SERVED_VERSION}", tables.version
    )
    _create_views(spark, schema)
    for table in (f"{schema}.{name}" for name in STAR_SCHEMAS):
        for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
            version, part = partition.removeprefix("version=").split("/part=")
            if int(version) != tables.version:
                spark.sql(
                    f"ALTER TABLE {table} DROP {_partition_spec(int(version), part)}"
                )


def read_views(spark: SparkSession, schema: str) -> DataFrame:
    """Union the eight catalog views into the long format of ``kpis.dashboard_feed``."""

    def read_in_long_format(name: str) -> DataFrame:
        view = spark.table(f"{schema}.{VIEW_PREFIX}{name}")
        *group_columns, kpi_column = view.columns
        value = col(kpi_column).cast("double").alias("kpi_value")
        return view.select(lit(name).alias("view_name"), *group_columns, value)

    kpi_df = reduce(
        lambda acc, df: acc.unionByName(df, True), map(read_in_long_format, VIEW_SQL)
    )
    return kpi_df.select(
        "view_name", "department", "admission_date", "gender", "kpi_value"
    )


def _add_partitions(tables: TableFolder, name: str, table: str) -> None:
    spark = tables.spark
    table_format = tables.format_of(name)
    if table_format not in FILE_FORMATS:
        raise ValueError(f"the catalog can serve folders only in one of {FILE_FORMATS}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({STAR_SCHEMAS[name].toDDL()}) USING {table_format}"
        " PARTITIONED BY (version INT, part STRING) LOCATION ?",
        [filesystem.qualify_path(spark, f"{tables.path}/{name}")],
    )
    for part, folder in tables.locations(name).items():
        partition = _partition_spec(tables.version, part)
        location = filesystem.qualify_path(spark, folder)
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION ?", [location]
        )


def _partition_spec(version: int, part: str) -> str:
    return f"PARTITION (version = {version}, part = '{part}')"


def _switch_version(spark: SparkSession, table: str, folder: str, version: int) -> None:
    location = f"{folder}/{uuid4().hex}"
    spark.sql("SELECT ? AS version", [version]).write.parquet(location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (version INT) USING parquet"
        " PARTITIONED BY (slot INT) LOCATION ?",
        [folder],
    )
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (slot = 0) LOCATION ?",
        [location],
    )
    spark.sql(f"ALTER TABLE {table} PARTITION (slot = 0) SET LOCATION ?", [location])


def _create_views(spark: SparkSession, schema: str) -> None:
    def build_snapshot_subquery(name: str) -> str:
        version_sql = f"SELECT version FROM {schema}.{SERVED_VERSION}"
        return f"(SELECT * FROM {schema}.{name} WHERE version = ({version_sql}))"

    patient_facts = f"{build_snapshot_subquery(FACTS)} JOIN {build_snapshot_subquery(PATIENTS)} p ON patient_sk = p.surrogate_key"
    ward_facts = f"{patient_facts} JOIN {build_snapshot_subquery(DEPARTMENTS)} d ON department_sk = d.surrogate_key"
    for name, template in VIEW_SQL.items():
        body = template.format(patient_facts=patient_facts, ward_facts=ward_facts)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {schema}.{VIEW_PREFIX}{name} AS {body} GROUP BY ALL"
        )
