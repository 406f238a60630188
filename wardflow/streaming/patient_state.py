"""Track per-patient streaming state in Spark's state store to avoid table scans."""

import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, NumericType, StructType, TimestampNTZType

from wardflow.functions.measures import has_patient
from wardflow.functions.times import MICROSECOND, day_of, time_bucket_index
from wardflow.plans.events import RECENCY_ORDER
from wardflow.schemas import select_fields
from wardflow.scratch import checkpointed

# Spark spends about a millisecond on each key it passes to Python, so patients are hash-bucketed.
# More buckets make a small batch rewrite less state. Changing the count requires a new checkpoint.
PATIENT_BUCKETS = 2**14

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_known_days(events_df: DataFrame) -> DataFrame:
    """Union the events of identified patients with each patient's admission days so far.

    The days allow partition pruning in tables partitioned by day. Their count is bounded by the
    calendar, even for a placeholder id. Use ``split_known_days`` to separate the two row types.
    """
    events_df = events_df.where(has_patient())
    known_days = sort_array(collect_set(day_of("admission_time"))).alias("known_days")
    return events_df.unionByName(
        events_df.groupBy("patient_id").agg(known_days), allowMissingColumns=True
    )


def split_known_days(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into its events and one row per ``patient_id`` with sorted ``known_days``."""
    batch_df = checkpointed(batch_df)
    is_event = col("known_days").isNull()
    patient_days_df = batch_df.where(~is_event).select("patient_id", "known_days")
    return batch_df.where(is_event).drop("known_days"), patient_days_df


def track_latest_admission_changes(events_df: DataFrame, *columns: str) -> DataFrame:
    """Emit a row with ``old`` and ``new`` structs whenever a patient's latest admission changes.

    The structs include ``columns``, and ``old`` is null for a new patient. The state is one record
    per patient, stored by hash bucket, and a batch loads only the buckets of its patients. Events
    are partially deduplicated before the shuffle to limit skew from placeholder ids.
    """
    record_schema = select_fields(events_df.schema, *RECENCY_ORDER, *columns)
    sort_keys = _ranks(
        struct(*RECENCY_ORDER), select_fields(events_df.schema, *RECENCY_ORDER)
    )
    # The record breaks ties between sort keys, so a retried task chooses the same admission.
    admissions_df = events_df.where(has_patient()).select(
        pmod(xxhash64("patient_id"), lit(PATIENT_BUCKETS)).alias("bucket"),
        "patient_id",
        *[sort_key.alias(f"rank_{index}") for index, sort_key in enumerate(sort_keys)],
        to_json(struct(*record_schema.names), _JSON_TIMESTAMP_OPTIONS).alias("record"),
    )
    return (
        admissions_df.mapInArrow(_keep_latest_within_batches, admissions_df.schema)
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            outputStructType="old string, new string",
            stateStructType="admissions binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(
            *[
                from_json(name, record_schema, _JSON_TIMESTAMP_OPTIONS).alias(name)
                for name in ("old", "new")
            ]
        )
    )


def _ranks(value: Column, kind: DataType) -> list[Column]:
    """Convert ``value`` to non-null numeric and string sort keys that preserve its ordering.

    Pandas would otherwise distort nulls and out-of-range timestamps.
    """
    if isinstance(kind, StructType):
        return [
            sort_key
            for field in kind
            for sort_key in _ranks(value[field.name], field.dataType)
        ]
    if isinstance(kind, TimestampNTZType):
        value = time_bucket_index(value, MICROSECOND)
    elif not isinstance(kind, NumericType):
        return [coalesce(value.cast("string"), lit(""))]
    return [coalesce(value, lit(-(2**63)))]


def _keep_latest_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each patient's latest admission within each Arrow batch."""
    for batch in batches:
        sort_columns = batch.drop_columns(["bucket", "patient_id"]).schema.names
        indices = pc.sort_indices(batch, [(name, "ascending") for name in sort_columns])
        sorted_table = pa.table(
            {"patient_id": batch["patient_id"].take(indices), "row": indices}
        )
        latest = sorted_table.group_by("patient_id", use_threads=False).aggregate(
            [("row", "last")]
        )
        yield batch.take(latest["row_last"].combine_chunks())


def _update_bucket_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert newer admissions into a bucket's state and yield the old and new record pairs."""
    stored = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    updates = {}
    for batch in batches:
        for _, patient_id, *admission in zip(*[batch[name].tolist() for name in batch]):
            if admission > (updates.get(patient_id) or stored.get(patient_id, [])):
                updates[patient_id] = admission
    if updates:
        # Serial numbers too large for a bigint arrive as decimals, so convert them to int for JSON.
        serialized_state = json.dumps(stored | updates, default=int).encode()
        state.update((zlib.compress(serialized_state, zlib.Z_BEST_SPEED),))
        old_records = [
            stored[patient_id][-1] if patient_id in stored else None
            for patient_id in updates
        ]
        yield pd.DataFrame(
            {
                "old": old_records,
                "new": [admission[-1] for admission in updates.values()],
            }
        )
