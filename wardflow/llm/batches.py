"""Helpers for running Arrow and NumPy code in tasks, in chunks that bound worker memory."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.llm.columns import column_named

# Target chunk size, in bytes of text or list elements. A larger row starts its own chunk.
CHUNK_SIZE = 2**19
_ROW_OVERHEAD = 64

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[pa.Array], Sequence[Any]]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets a limit.

    Spark's default 64 MB batch is held in several off-heap copies. Evaluation is lazy, so
    the setting has to stay on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def split_batches(batches: Batches, column: str | int) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks at row boundaries, by the size of a text or list column."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = (
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
        )
        for start, end in pairwise(find_run_boundaries(np.cumsum(sizes) // CHUNK_SIZE)):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_fn: Callable[[tuple], int] = len
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into record batches of bounded size, as measured by ``size_fn``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += size_fn(row) + _ROW_OVERHEAD
        if buffer_size >= CHUNK_SIZE:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def broadcast_value(df: DataFrame, value: Any) -> Callable[[], Any]:
    """Broadcast a bounded-size value with its class definitions and return a loader for tasks."""
    broadcast = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def add_columns(
    df: DataFrame,
    input_col: Column,
    added_ddl: str,
    transform_factory: Callable[[], BatchTransform],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Compute the columns declared in ``added_ddl`` from a text or list column, without a shuffle.

    Each task calls ``transform_factory`` once to get a function that maps a chunk of ``input_col``
    to one array per added column. Existing columns with the same names are replaced, and those
    in ``drop`` are removed.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = df.drop(*added_schema.names, *drop).schema
    output_schema = StructType(passthrough_schema.fields + added_schema.fields)
    added_types = to_arrow_schema(added_schema).types

    def append_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        transform = None
        for chunk in split_batches(batches, len(passthrough_schema)):
            transform = transform or transform_factory()
            *passthrough_arrays, values = chunk.columns
            added_arrays = [
                pa.array(data, dtype)
                for data, dtype in zip(transform(values), added_types)
            ]
            yield pa.record_batch(
                passthrough_arrays + added_arrays, names=output_schema.names
            )
        if transform:
            # Spark reuses Python workers, so free this task's model before the next task runs.
            del transform
            gc.collect()

    input_df = limit_arrow_batch_size(df).select(
        *map(column_named, passthrough_schema.names), input_col
    )
    return input_df.toDF(*map(str, range(len(passthrough_schema) + 1))).mapInArrow(
        append_columns, output_schema
    )
