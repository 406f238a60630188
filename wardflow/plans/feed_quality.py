"""Data quality metrics for the incoming feed: violations, drift, lost messages, retries and lag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_if,
    greatest,
    instr,
    least,
    length,
    lit,
    pi,
    pmod,
    regexp_extract_all,
    reverse,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardflow.functions.measures import MAX_AGE, age_band, has_patient
from wardflow.functions.times import (
    HOUR,
    elapsed,
    microseconds_to_units,
    timestamp_literal,
)
from wardflow.operators.joins import join_null_safe
from wardflow.operators.json_objects import list_fields
from wardflow.operators.ordering import SlicedWindow, max_before
from wardflow.plans import silver
from wardflow.plans.events import first_stay_reports
from wardflow.schemas import ADMISSION, PAYLOAD_COLUMN, WARD_KEY
from wardflow.scratch import checkpointed

# A shift counts as drift if it exceeds both this multiple of sampling noise and this minimum share.
DRIFT_NOISE_FACTOR = 4
DRIFT_MIN_SHARE = 0.05


def count_violations(*rule_names: str) -> list[Column]:
    """Return aggregates counting the parsed payloads that violate each rule (default: all)."""
    admission = col("admission_time")
    discharge = col("discharge_time")
    age = col("age")
    rules = {
        "unparseable": ~col("is_object"),
        "no_patient": ~has_patient(),
        "no_admission": admission.isNull(),
        "future_admission": admission > col("ingested_at"),
        "age_over_100": age > MAX_AGE,
        "age_missing_or_low": age.isNull() | (age < 1),
        "no_discharge": discharge.isNull(),
        "discharge_before_admission": discharge < admission,
    }
    return [count_if(rules[name]).alias(name) for name in rule_names or rules]


def profile_rules(bronze: DataFrame) -> DataFrame:
    """Count the payloads that violate each validation rule per ward, before any repair."""
    parsed = silver.parse(
        bronze, *WARD_KEY, "patient_id", "age", "admission_time", "discharge_time"
    )
    return parsed.groupBy(*WARD_KEY).agg(
        count("*").alias("event_count"), *count_violations()
    )


def find_schema_drift(bronze: DataFrame) -> DataFrame:
    """List each observed field name and JSON type with its count and first and last seen times."""
    return (
        list_fields(
            silver.identify(bronze).select("ingested_at", PAYLOAD_COLUMN),
            PAYLOAD_COLUMN,
        )
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("event_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("is_declared", col("field_name").isin(ADMISSION.names))
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report redelivered messages and offset gaps for each topic partition.

    Accepts the topic's messages or the bronze table landed from them. Each task packs blocks of
    64 consecutive offsets into bitmaps, and only these blocks are shuffled and sorted.
    """
    bit_index = pmod("msg_offset", lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    by_block = messages.groupBy(
        "msg_partition", (col("msg_offset") - bit_index).alias("block")
    )
    blocks = checkpointed(
        by_block.agg(bit_or(bit_mask).alias("bits"), count("*").alias("rows"))
    )

    # One character per offset, from the start of the block to its last message.
    bit_string = reverse(F.bin("bits"))
    first_offset = col("block") + (instr(bit_string, "1") - 1)
    last_offset = col("block") + (length(bit_string) - 1)
    gaps_within = transform(regexp_extract_all(bit_string, lit("1(0+)")), length)
    gap_before = first_offset - col("last_before") - 1
    gaps = F.filter(concat(gaps_within, array(gap_before)), lambda gap: gap > 0)
    message_count = F.sum(bit_count("bits"))
    return (
        SlicedWindow(blocks, ["msg_partition"], ["block"])
        .scan(blocks, last_before=max_before(last_offset))
        .withColumn("gaps", gaps)
        .groupBy("msg_partition")
        .agg(
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            message_count.alias("message_count"),
            (F.sum("rows") - message_count).alias("redelivered_count"),
            F.sum(size("gaps")).alias("gap_count"),
            (F.max(last_offset) - F.min(first_offset) - (message_count - 1)).alias(
                "missing_count"
            ),
            zeroifnull(F.max(array_max("gaps"))).alias("largest_gap"),
        )
    )


def profile_reporting_lag(events: DataFrame) -> DataFrame:
    """Summarise the lag between an admission and its first report, per hospital.

    This shows how far back late-arriving data can change recent metrics. Repaired admission times
    equal their ingestion time, so zero lags are counted separately and excluded from the mean.
    """
    lag = col("lag_hours")
    return (
        first_stay_reports(events, "hospital_id")
        .withColumn(
            "lag_hours",
            microseconds_to_units(
                elapsed(col("admission_time"), col("ingested_at")), HOUR
            ),
        )
        .groupBy("hospital_id")
        .agg(
            count("*").alias("admissions"),
            count_if(lag <= 0).alias("no_lag"),
            count_if((lag > 0) & (lag <= 1)).alias("within_1h"),
            count_if((lag > 1) & (lag <= 72)).alias("within_72h"),
            count_if(lag > 72).alias("over_72h"),
            avg(when(lag > 0, lag)).alias("mean_lag_hours"),
            F.max(when(lag > 0, lag)).alias("max_lag_hours"),
        )
    )


def profile_retries(events: DataFrame) -> DataFrame:
    """Summarise retry counts and the time from a report's first to last copy, per hospital.

    The maximum span is how long deduplication must retain state to catch every retry.
    """
    span_hours = when(
        col("copies") > 1,
        microseconds_to_units(elapsed(col("first"), col("last")), HOUR),
    )
    return (
        events.filter(has_patient())
        .groupBy(*ADMISSION.names)
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
        .groupBy("hospital_id")
        .agg(
            count("*").alias("reports"),
            count(span_hours).alias("retried_reports"),
            F.sum(col("copies") - 1).alias("retries"),
            avg(span_hours).alias("mean_span_hours"),
            F.max(span_hours).alias("max_span_hours"),
        )
    )


def find_value_drift(events: DataFrame, since: datetime) -> DataFrame:
    """Measure distribution drift per hospital and feature for events ingested from ``since`` on.

    A sender that recodes a field or stops populating it passes validation but shifts its
    distribution. ``shifted_share`` is the total variation distance: the share of recent events
    that would have to change value to match the earlier distribution. ``chance_share`` is its
    expected value from sampling noise alone.
    """
    features = {
        "department": col("department"),
        "gender": col("gender"),
        "age_band": age_band(),
        "has_discharge": col("discharge_time").isNotNull(),
        "has_bed": col("bed_id").isNotNull(),
    }
    is_recent = col("ingested_at") >= timestamp_literal(since)
    feature_window = Window.partitionBy("hospital_id", "trait")
    n_recent = col("recent_events")
    n_earlier = col("earlier_events")
    shift = F.abs(col("recent") / n_recent - col("earlier") / n_earlier)
    pooled_share = (col("recent") + col("earlier")) / (n_recent + n_earlier)
    expected_shift = sqrt(
        2 / pi() * pooled_share * (1 - pooled_share) * (1 / n_recent + 1 / n_earlier)
    )
    drift_threshold = greatest(
        DRIFT_NOISE_FACTOR * col("chance_share"), lit(DRIFT_MIN_SHARE)
    )
    return (
        events.withColumns(
            {name: value.cast("string") for name, value in features.items()}
        )
        .unpivot(["hospital_id", "ingested_at"], list(features), "trait", "value")
        .groupBy("hospital_id", "trait", "value")
        .agg(count_if(is_recent).alias("recent"), count_if(~is_recent).alias("earlier"))
        .withColumns(
            {
                f"{period}_events": F.sum(period).over(feature_window)
                for period in ("recent", "earlier")
            }
        )
        .filter((n_recent > 0) & (n_earlier > 0))
        .groupBy("hospital_id", "trait", n_recent, n_earlier)
        .agg(
            (F.sum(shift) / 2).alias("shifted_share"),
            (F.sum(expected_shift) / 2).alias("chance_share"),
        )
        .withColumn("is_drifting", col("shifted_share") > drift_threshold)
    )


def sample_for_audit(events: DataFrame, per_ward: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of events stratified by ward, with a sampling weight per row.

    The events with the lowest hashes are selected, so the sample depends on ``seed`` but not on
    row order. Spark keeps only each task's top ``per_ward`` rows of a ward before the shuffle.
    """
    sample_window = Window.partitionBy(*WARD_KEY).orderBy(
        xxhash64(lit(seed), "event_id"), "event_id"
    )
    ranked = events.select(
        *WARD_KEY, row_number().over(sample_window).alias("draw_number"), "event_id"
    )
    stratum_sizes = events.groupBy(*WARD_KEY).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_ward))
    sample = ranked.filter(col("draw_number") <= per_ward)
    return join_null_safe(sample, stratum_sizes, WARD_KEY).withColumn("weight", weight)
