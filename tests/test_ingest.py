"""Test bronze and silver ingestion. All messages, including corrupt ones, are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    NOW,
    append_parquet_file,
    as_tuples,
    assert_fixed_columns,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_df,
    read_rows,
)
from wardflow.plans import feed_quality
from wardflow.queries import QUERIES
from wardflow.schemas import (
    BRONZE_EVENTS,
    PATIENT_EVENTS,
    PAYLOAD_COLUMN,
    TOPIC_MESSAGES,
)
from wardflow.sources.table_folder import TableFolder


def make_message(offset: int, value: bytes | None) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_value": value,
        "enqueued_at": NOW,
    }


@pytest.mark.parametrize("name", ["bronze_ingest_stream", "bronze_live_subscription"])
def test_bronze_stores_every_message_as_text(spark, data_dir, name):
    expected = [
        (row["msg_partition"], row["msg_offset"], row["enqueued_at"])
        + (
            (
                None
                if row["msg_value"] is None
                else row["msg_value"].decode(errors="replace")
            ),
        )
        for row in read_rows(data_dir, "topic_messages")
    ]
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_subscription_resumes_from_checkpoint_in_given_root(spark, tmp_path):
    for offset in (1, 9):
        append_parquet_file(
            tmp_path / "topic_messages.parquet",
            [make_message(offset, b"x")],
            TOPIC_MESSAGES,
        )
        bronze_df = QUERIES["bronze_live_subscription"](
            spark, str(tmp_path), root=f"{tmp_path}/root"
        )
    assert_same_rows(bronze_df.select("msg_offset"), [(1,), (9,)])
    assert len(list(tmp_path.glob("root/checkpoint/commits/[0-9]*"))) == 2


def test_bronze_offset_audit_reports_skipped_offsets(spark, data_dir):
    bronze_df = QUERIES["bronze_live_subscription"](spark, data_dir)
    assert_matches_sql(
        feed_quality.audit_offsets(bronze_df), data_dir, "FROM $topic_offset_audit"
    )


def test_detects_gaps_within_and_across_offset_blocks(spark):
    offsets = [-1, 0, 63, 63, 64, *range(128, 256), 257, 2**40]
    messages = make_df(
        spark, [make_message(offset, None) for offset in offsets], TOPIC_MESSAGES
    )
    gaps = [62, 63, 1, 2**40 - 258]
    expected = (0, -1, 2**40, len(offsets) - 1, 1, len(gaps), sum(gaps), max(gaps))
    assert as_tuples(feed_quality.audit_offsets(messages)) == [expected]


@pytest.mark.parametrize("name", ["silver_clean", "silver_clean_stream"])
def test_silver_is_parsed_and_repaired(spark, data_dir, name):
    silver_df = QUERIES[name](spark, data_dir)
    age = col("age")
    is_valid_age = when(col("age_repaired"), age.between(1, 90)).otherwise(
        age.eqNullSafe(col("kept_age"))
    )
    assert_fixed_columns(silver_df, data_dir, "silver_clean", "age")
    assert as_tuples(silver_df.select(is_valid_age).distinct()) == [(True,)]
