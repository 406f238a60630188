"""Streaming deduplication that tolerates heavily duplicated keys."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], state_ttl: timedelta | None = None
) -> DataFrame:
    """Emit one row per key. State holds one entry per key and never expires by default.

    With ``state_ttl``, a key is evicted after that duration, which bounds the state size. The
    watermark uses processing time, so no rows are dropped as late data.
    """
    batch_deduped_df = _deduplicate_within_batches(stream_df, list(keys))
    if state_ttl is None:
        return batch_deduped_df.dropDuplicates(list(keys))
    return (
        batch_deduped_df.withColumn("_seen_at", current_timestamp())
        .withWatermark("_seen_at", f"{state_ttl.total_seconds():f} seconds")
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_seen_at")
    )


def _deduplicate_within_batches(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate each Arrow batch, which reduces a hot key's rows by roughly 10,000x.

    Streaming ``dropDuplicates`` has no map-side aggregation, so without this step all
    duplicates of a key would be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
