"""Load and join the gold star schema: two dimensions and a fact table."""

from collections.abc import Callable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardflow.schemas import (
    DIM_DEPARTMENT,
    DIM_PATIENT,
    FACT_PATIENT_OPERATIONS,
    WARD_KEY,
)
from wardflow.sources.table_folder import TableFolder
from wardflow.sources.tables import read_with_schema_check

PATIENTS = "dim_patient"
DEPARTMENTS = "dim_department"
FACTS = "fact_patient_operations"

STAR_SCHEMAS = {
    PATIENTS: DIM_PATIENT,
    DEPARTMENTS: DIM_DEPARTMENT,
    FACTS: FACT_PATIENT_OPERATIONS,
}


class Star:
    """A snapshot of the three gold tables. ``load`` reads a table by name on first access.

    The joins use no hints. Neither dimension has a guaranteed size, so Spark broadcasts one
    only when its measured size is small, and otherwise splits any skewed partitions.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self.table = cache(lambda name: load(name).select(*STAR_SCHEMAS[name].names))

    @classmethod
    def from_gold(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Star":
        """Load the tables published by a gold job, defaulting to the latest version."""
        return cls(TableFolder(spark, folder, version).read)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> "Star":
        """Load external Parquet tables, validating each against its declared schema."""
        return cls(
            lambda name: read_with_schema_check(spark, paths[name], STAR_SCHEMAS[name])
        )

    @property
    def patients(self) -> DataFrame:
        return self.table(PATIENTS)

    @property
    def departments(self) -> DataFrame:
        return self.table(DEPARTMENTS)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def register(self) -> None:
        """Register the tables as temp views under their names, once all three have loaded."""
        tables = {name: self.table(name) for name in STAR_SCHEMAS}
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """Return each ``table_name`` with its ``row_count``, counted in parallel in one query."""
        counts = [
            self.table(name).agg(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in STAR_SCHEMAS
        ]
        return reduce(DataFrame.union, counts)

    def with_patient(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join each fact to the patient version it references, whether or not it is current."""
        versions = self.patients.withColumnRenamed("surrogate_key", "patient_sk")
        return facts.join(versions, "patient_sk", how)

    def with_ward(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join each fact to the hospital and department it references."""
        wards = self.departments.select(
            col("surrogate_key").alias("department_sk"), *WARD_KEY
        )
        return facts.join(wards, "department_sk", how)

    def joined(self, how: str = "inner") -> DataFrame:
        """Return the facts joined to both dimensions."""
        return self.with_ward(self.with_patient(self.facts, how), how)
