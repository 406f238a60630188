"""Readers for a data directory with one ``<table>.parquet`` file or folder per standard table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.star import STAR_SCHEMAS, Star
from wardflow.schemas import BRONZE_EVENTS, PATIENT_EVENTS, TOPIC_MESSAGES
from wardflow.sources.tables import stream_table

# Snapshot time of the standard extract, used as the default ``now`` in queries.
AS_OF = datetime(2024, 1, 29)

_SCHEMAS = {
    "topic_messages": TOPIC_MESSAGES,
    "bronze_events": BRONZE_EVENTS,
    "patient_events": PATIENT_EVENTS,
    **STAR_SCHEMAS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), _SCHEMAS[name])


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "bronze_events")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "patient_events")


def load_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(lambda name: table(spark, data_dir, name))
