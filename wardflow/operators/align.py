"""Compare a DataFrame's schema with an expected schema and align the DataFrame to it."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import (
    DataType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wardflow.functions.times import MICROSECOND, timestamp_literal, parse_iso_time


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match the expected schema."""


@dataclass(frozen=True)
class SchemaDifference:
    """Missing columns, unexpected columns and descriptions of type mismatches."""

    missing: list[str]
    surplus: list[str]
    conflicts: list[str]


def compare_schemas(actual: StructType, expected: StructType) -> SchemaDifference:
    """Compare two schemas, matching column names case-insensitively as Spark does."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    expected_types = {
        field.name.lower(): field.dataType.simpleString() for field in expected
    }
    return SchemaDifference(
        missing=[name for name in expected.names if name.lower() not in actual_types],
        surplus=[name for name in actual.names if name.lower() not in expected_types],
        conflicts=[
            f"column {name} is {actual_types[name]}, expected {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ],
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly.

    Missing columns are filled with nulls and extra columns are dropped. Values that cannot be
    cast become null, so no rows are lost.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        if source := source_fields.get(field.name.lower()):
            value = _cast_column(col(source.name), source.dataType, field.dataType)
        else:
            value = lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if (source_type, target_type) == (StringType(), TimestampNTZType()):
        return parse_iso_time(value)
    if (source_type, target_type) == (TimestampType(), TimestampNTZType()):
        return timestamp_literal(datetime(1970, 1, 1)) + lit(MICROSECOND) * unix_micros(
            value
        )
    return value.try_cast(target_type)
