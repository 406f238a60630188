"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.queries.definitions import expand_placeholders
from wardflow.schemas import PATIENT_EVENTS
from wardflow.sources.table_folder import TableFolder

NOW = datetime(2024, 1, 29)
START = datetime(2024, 1, 1)


def timestamp_at(hours: float | None, microseconds: int = 0) -> datetime | None:
    """Return the timestamp at the given offset from Monday, 1 January 2024."""
    return (
        None
        if hours is None
        else START + timedelta(hours=hours, microseconds=microseconds)
    )


def make_event(
    event_id: int,
    patient: str | None,
    admission_hour: float,
    discharge_hour=None,
    **others,
) -> dict:
    """Build a synthetic silver event, with times given in hours since ``START``."""
    return {
        "event_id": event_id,
        "patient_id": patient,
        "gender": "Female",
        "age": 40,
        "department": "ICU",
        "admission_time": timestamp_at(admission_hour),
        "discharge_time": timestamp_at(discharge_hour),
        "bed_id": 1,
        "hospital_id": 1,
        "ingested_at": timestamp_at(admission_hour),
    } | others


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark, rows: list[dict], schema: StructType | str = PATIENT_EVENTS
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    table_dir: Path, rows: list[dict], schema: StructType = PATIENT_EVENTS
) -> str:
    """Add one Parquet file to a table directory and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(rows, schema), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{file_index:05d}.parquet")
    return str(table_dir)


def init_gold_tables(
    spark, data_dir: str, gold_dir: Path, *table_names: str
) -> TableFolder:
    """Initialize a gold directory with the named tables from ``data_dir``."""
    tables = TableFolder(spark, str(gold_dir))
    for name in table_names:
        tables.adopt(name, f"{data_dir}/{name}.parquet")
    tables.publish()
    return tables


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Query the tables in ``data_dir`` with DuckDB; ``sql`` may reference definitions as ``$name``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(source)).create_view(path.stem)
        return pa.table(conn.sql(expand_placeholders(sql)))


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 5) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(as_tuples(actual), key=sort_key)
    expected = sorted(as_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the SQL output in column names, types and rows."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)


def assert_fixed_columns(
    result: DataFrame, data_dir: str, name: str, *ignored_columns: str
) -> None:
    """Assert that ``result`` matches the named SQL definition except in ``ignored_columns``, which must exist."""
    assert set(ignored_columns) <= set(result.columns)
    assert_matches_sql(result.drop(*ignored_columns), data_dir, f"${name}")


def assert_unique(df: DataFrame, column: str) -> None:
    values = [value for (value,) in as_tuples(df.select(column))]
    assert None not in values and len(set(values)) == len(
        values
    ), f"{column} is not a key"


def label_components(edges: list[tuple[str, str]]) -> list[tuple[str, str, int]]:
    """Return each node with the minimum node and size of its connected component, using set unions."""
    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted((component[src], component[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            component.update(dict.fromkeys(smaller, larger))
    return [(node, min(members), len(members)) for node, members in component.items()]


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a stream that failed after writing its last batch but before committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
