"""Batch and streaming access to plain tables. The default format is Parquet."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardflow import filesystem
from wardflow.operators.align import SchemaMismatchError, compare_schemas

# Streaming these formats requires an explicit schema. Table formats such as Delta store their own.
FILE_FORMATS = ("parquet", "orc")

# Commit a backlog in micro-batches of this size, so a failure loses at most one batch of work.
BYTES_PER_BATCH = 64 * 2**30


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def read_with_schema_check(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read the expected columns, raising an error if any is missing or has a different type.

    Spark would otherwise read a missing column as all nulls, and every join on it would be empty.
    """
    df = spark.read.parquet(path)
    schema_diff = compare_schemas(df.schema, expected_schema)
    errors = [
        f"column {name} is missing" for name in schema_diff.missing
    ] + schema_diff.conflicts
    if errors:
        raise SchemaMismatchError(f"{path}: {'; '.join(errors)}")
    return df.select(*expected_schema.names)


def read_with_merged_schema(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table with schema merging. Columns added over time are null in older rows."""
    return spark.read.load(path, table_format, mergeSchema="true")


def awaits_first_batch(spark: SparkSession, path: str) -> bool:
    """Return whether a streaming sink is initialised but has no committed batch or schema yet."""
    metadata_path = f"{path}/_spark_metadata"
    if not filesystem.exists(spark, metadata_path):
        return False
    return not any(filesystem.list_names_descending(spark, f"{metadata_path}/[0-9]*"))


def register_external(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet files at ``path`` as external table ``name``, or update its location.

    Only the catalog changes. Files at the table's previous location are left in place.
    """
    location = filesystem.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, location])
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, location, "parquet")


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream the files in a folder as they arrive, oldest first, or stream a single file.

    Without ``schema``, the table must already have a file to infer it from. Each micro-batch is
    limited to ``files_per_batch`` files if given, otherwise to ``BYTES_PER_BATCH`` bytes.
    """
    reader = spark.readStream.format(table_format)
    if table_format in FILE_FORMATS:
        reader = reader.schema(schema or spark.read.load(path, table_format).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if filesystem.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.load(path)
