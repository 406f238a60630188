"""Start streaming queries with an append sink or a table update sink.

Every job takes a trigger interval, ``every``. With a value such as ``"1 minute"`` it runs until
stopped; with None it processes the available data and exits, which suits scheduled runs.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow import filesystem
from wardflow.operators.joins import join_null_safe
from wardflow.scratch import checkpointed
from wardflow.session import defaults
from wardflow.sources.table_folder import PartitionSpec, TableFolder

# Keep state on disk unless the session overrides it, as several jobs retain keys indefinitely.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several processes per file,
# which takes far longer than processing a small batch. This manager renames in place.
MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def start_append_stream(
    stream_df: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None,
    table_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a table with schema evolution.

    The sink's commit log guarantees exactly-once writes.
    """
    writer = stream_df.writeStream.format(table_format).options(
        path=folder, mergeSchema="true"
    )
    return _start_query(stream_df.sparkSession, writer, checkpoint, every)


def start_table_update_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, TableFolder], None],
    folder: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Update the tables in ``folder`` with ``batch_handler`` for each batch of new or updated rows.

    Changes are committed together with the batch id, making writes idempotent: a batch that
    Spark replays after a failure is either reprocessed or skipped as already committed.
    """
    last_published: TableFolder | None = None

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_published
        version = (
            last_published.version
            if last_published and last_published.is_newest()
            else None
        )
        tables = TableFolder(batch_df.sparkSession, folder, version)
        query_id = _get_current_query_id(batch_df.sparkSession)
        if batch_id <= tables.stream_progress.get(query_id, -1):
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_handler(batch_df, tables)
        tables.stream_progress[query_id] = batch_id
        tables.publish()
        last_published = tables

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return _start_query(stream_df.sparkSession, writer, checkpoint, every)


def is_only_writer(tables: TableFolder) -> bool:
    """Return whether this query wrote every version of the folder. Call within a batch handler."""
    return (
        tables.version
        == tables.stream_progress.get(_get_current_query_id(tables.spark), -1) + 1
    )


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) within a batch handler.

    ``PartitionSpec.gather`` is a no-op without AQE, which Spark disables for stateful streams.
    Stateful operators are planned before the handler receives the batch, and the setting is
    restored before the next batch, so their partitioning stays fixed.
    """
    previous_value = spark.conf.get(_ADAPTIVE_SETTING)
    spark.conf.set(_ADAPTIVE_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE_SETTING, previous_value)


def upsert(
    changed: DataFrame,
    tables: TableFolder,
    name: str,
    keys: Sequence[str],
    division: PartitionSpec,
    keep: Column | None = None,
) -> None:
    """Insert or replace rows by key, reading and writing only the affected partitions.

    ``changed`` must have one row per key, and the keys must determine its partition. If ``keep``
    is given and evaluates to false or null for a row, that key is deleted instead.
    """
    changed = checkpointed(changed)
    partitions = division.parts_of(changed)
    stored_df = tables.read_parts(name, division, partitions, changed.schema)
    unchanged_df = join_null_safe(stored_df, changed.select(*keys), keys, "left_anti")
    merged_df = unchanged_df.unionByName(
        changed if keep is None else changed.filter(keep)
    )
    tables.replace_parts(name, division, partitions, division.gather(merged_df))


def _get_current_query_id(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    is_mounted = filesystem.qualify_path(spark, checkpoint).startswith("file:")
    # A query copies the session config at startup, so the caller's settings can be restored after.
    with defaults(
        spark, STATE_STORE_DEFAULTS | (MOUNTED_DISK_DEFAULTS if is_mounted else {})
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
