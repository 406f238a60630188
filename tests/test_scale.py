"""Use small datasets to test the query plans and partition sizes that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    repeat,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tests.support import (
    NOW,
    START,
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    settings,
)
from wardflow.functions.times import MINUTE, timestamp_literal
from wardflow.models.ages import impute_ages
from wardflow.operators import intervals, joins
from wardflow.operators.ordering import (
    MIN_SLICE_ROWS_SETTING,
    SlicedWindow,
    lag_struct,
    count_before,
)
from wardflow.plans.events import build_patient_timelines
from wardflow.queries import QUERIES, dataset
from wardflow.schemas import PAYLOAD_COLUMN
from wardflow.sources.tables import stream_table

NUM_ROWS = 30_000


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate a large dataset."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        MIN_SLICE_ROWS_SETTING: "200",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def low_skew_limits(spark, as_if_large):
    """Scale the AQE skew join thresholds down to the size of the test data."""
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, conf):
        yield


def get_max_partition_size(df, column: str) -> int:
    """Return the row count of the largest partition when computing ``column``."""
    partitions_df = df.select(spark_partition_id().alias("partition"), column)
    return partitions_df.toArrow().to_pandas().partition.value_counts().max()


def make_skewed_events(spark, minute_offset):
    """Build events admitted at ``minute_offset``, with every third sharing one patient ID."""
    row_id = col("id")
    return spark.range(NUM_ROWS).select(
        row_id.alias("event_id"),
        when(row_id % 3 == 0, "placeholder")
        .otherwise(F.hex(row_id))
        .alias("patient_id"),
        (timestamp_literal(START) + lit(MINUTE) * minute_offset).alias(
            "admission_time"
        ),
        lit(None).cast("timestamp_ntz").alias("discharge_time"),
    )


def test_skewed_group_is_split_when_input_is_partitioned_by_key(spark, as_if_large):
    df = make_skewed_events(spark, col("id")).repartition("patient_id")
    scanned_df = SlicedWindow(df, ["patient_id"], ["event_id"]).scan(
        df, before=lag_struct("event_id")
    )
    assert get_max_partition_size(scanned_df, "before.event_id") < NUM_ROWS / 10


def test_stay_deduplication_and_window_scan_share_one_shuffle(spark, as_if_large):
    timelines, stays_df = build_patient_timelines(
        make_skewed_events(spark, floor(col("id") / 6))
    )
    scanned_df = timelines.scan(stays_df, earlier=count_before())
    assert get_max_partition_size(scanned_df, "earlier") < NUM_ROWS / 10
    main_branch = get_executed_plan(scanned_df).split("BroadcastQueryStage")[0]
    assert (
        main_branch.count("Exchange hashpartitioning")
        == main_branch.count("Sort [")
        == 1
    )

    hot_key_df = scanned_df.where("patient_id = 'placeholder'").select(
        "event_id", "earlier"
    )
    assert_same_rows(
        hot_key_df, [(6 * stay + 3, stay) for stay in range(NUM_ROWS // 6)]
    )


def test_duplicate_stay_reports_are_partially_aggregated_before_shuffle(
    spark, as_if_large
):
    events_df = make_skewed_events(spark, when(col("id") < 6, col("id")).otherwise(1))
    timelines, stays_df = build_patient_timelines(events_df, reports=count("*"))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_", get_executed_plan(stays_df)
    )

    scanned_df = timelines.scan(stays_df, earlier=count_before()).where(
        "patient_id = 'placeholder'"
    )
    expected = [(0, 1, 0), (NUM_ROWS - 3, NUM_ROWS // 3 - 2, 1), (3, 1, 2)]
    assert_same_rows(scanned_df.select("event_id", "reports", "earlier"), expected)


def test_patient_dimension_join_splits_skewed_surrogate_key(
    spark, standard_dir, low_skew_limits
):
    row_id = col("id")
    patient_sk = when(row_id % 3 == 0, 1).otherwise(row_id)
    facts_df = spark.range(NUM_ROWS, numPartitions=8).withColumn(
        "patient_sk", patient_sk
    )
    joined_df = dataset.load_star(spark, standard_dir).with_patient(facts_df, "left")
    assert get_max_partition_size(joined_df, "id") < NUM_ROWS / 10


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, as_if_large):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )
    lookup_df = spark.range(400).selectExpr("id % 300 AS key", "id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_salted(df, lookup_df, ["key"], "id", "left")
        assert get_max_partition_size(joined_df, "found") < joined_df.count() / 10
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_membership_flag_avoids_partition_skew(spark, as_if_large, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(NUM_ROWS, numPartitions=16)
    value = expr("if(id % 3 = 0, 0, nullif(id, 1))")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        flagged_df = joins.with_membership_flag(
            df, "is_listed", value, spark.range(3), col("id")
        )
        assert get_max_partition_size(flagged_df, "is_listed") < NUM_ROWS / 10
    assert_same_rows(flagged_df, [(n, n % 3 == 0 or n == 2) for n in range(NUM_ROWS)])


def test_erasure_receipt_is_unchanged_without_broadcasts(
    spark, standard_dir, monkeypatch
):
    receipt = as_tuples(QUERIES["patient_erasure"](spark, standard_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert receipt
    assert_same_rows(QUERIES["patient_erasure"](spark, standard_dir), receipt)


def test_group_totals_are_added_to_every_row_without_partition_skew(spark, as_if_large):
    df = spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = joins.with_group_totals(df, ["key"], "id", size=(count("*"), F.sum))
        assert get_max_partition_size(totals_df, "size") < NUM_ROWS / 10
    assert_same_rows(
        totals_df.groupBy("size").count(),
        [(1, 2 * NUM_ROWS // 3), (NUM_ROWS // 3, NUM_ROWS // 3)],
    )


@pytest.mark.parametrize(
    "match", [intervals._direct_range_join, intervals._segment_tree_join]
)
def test_range_join_avoids_partition_skew(spark, as_if_large, match):
    points_df = spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "id AS time"
    )
    intervals_df = points_df.select("key").distinct()
    intervals_df = intervals_df.selectExpr(
        "key AS id", "key", "0L start", "bigint(NULL) end", "key value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = match(points_df, intervals_df)
        assert (
            matched_df.count() == NUM_ROWS
            and get_max_partition_size(matched_df, "value") < NUM_ROWS / 10
        )


def test_age_imputation_avoids_partition_skew(spark, as_if_large):
    payload = to_json(struct("patient_id", lit(40).alias("age")))
    bronze_columns = {PAYLOAD_COLUMN: payload, "ingested_at": timestamp_literal(START)}
    bronze_df = make_skewed_events(spark, lit(0)).withColumns(bronze_columns)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_size(impute_ages(bronze_df, NOW), "estimated_age")
            < NUM_ROWS / 10
        )


@pytest.mark.parametrize("length, is_broadcast", [(1, True), (1_000, False)])
def test_broadcast_respects_byte_limit(
    spark, as_if_large, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5_000)
    labels_df = spark.range(10).withColumn(
        "label", repeat(col("id").cast("string"), length)
    )
    joined_df = spark.range(100).join(joins.broadcast_if_small(labels_df), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert len(as_tuples(joined_df)) == 10


def test_silver_clean_uses_no_shuffles_or_python_udfs(spark, standard_dir):
    plan = get_executed_plan(QUERIES["silver_clean"](spark, standard_dir))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_change_detection_shuffles_each_side_once(spark, standard_dir, as_if_large):
    plan = get_executed_plan(QUERIES["patient_change_detection"](spark, standard_dir))
    assert len(re.findall(r"Exchange hashpartitioning.*\n.*partial_", plan)) == 2
    assert plan.count("Exchange") == 2


def test_view_uses_predicate_pushdown_and_column_pruning(spark, standard_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["kpi_overstay_patients"](spark, standard_dir))
    assert "GreaterThan(length_of_stay_hours,50.0)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "patient_sk:bigint,department_sk:bigint,length_of_stay_hours:double",
        "surrogate_key:bigint,gender:string",
        "surrogate_key:bigint,department:string",
    }
