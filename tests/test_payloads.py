"""Test payload and timestamp parsing. All payloads, including corrupted ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import NOW, as_tuples, assert_same_rows, timestamp_at, make_df
from wardflow.functions.measures import stay_hours
from wardflow.functions.times import parse_iso_time
from wardflow.plans import feed_quality
from wardflow.schemas import BRONZE_EVENTS, PAYLOAD_COLUMN

TIMESTAMP_CASES = {
    "2024-01-05T10:20:30.123456": datetime(2024, 1, 5, 10, 20, 30, 123456),
    "2024-01-05T10:20:30.1234569": datetime(2024, 1, 5, 10, 20, 30, 123456),
    "2024-01-05 10:20:30": datetime(2024, 1, 5, 10, 20, 30),
    "2024-01-05T10:20": datetime(2024, 1, 5, 10, 20),
    "2024-01-05": datetime(2024, 1, 5),
    "2024-01-05T10:20:30Z": datetime(2024, 1, 5, 10, 20, 30),
    "2024-01-05T02:00:00+05:30": datetime(2024, 1, 4, 20, 30),
    "2024-01-05T10:20-0330": datetime(2024, 1, 5, 13, 50),
    "2024-01-05T10:00:00-00:30": datetime(2024, 1, 5, 10, 30),
    "2024-01-05T10:00:00+02": datetime(2024, 1, 5, 8),
    "2023-10-01T02:30:00": datetime(2023, 10, 1, 2, 30),
    "2024-02-30T08:15:00": None,
    "2024-01-05T27:00:00": None,
    "2024-01-05T10:00:00+25:00": None,
    "2024-01-05T10:00:00 Europe/Paris": None,
    "2024-01-05\n": None,
    "2024-1-5": None,
    "17/01/2024 09:40": None,
    "2024": None,
    "T07:30": None,
    "pending": None,
    "": None,
    None: None,
}

INVALID_PAYLOADS = [
    None,
    "",
    "plain text",
    "null",
    "7",
    '"text"',
    '[{"patient_id": "a"}]',
    '{"patient_id": "a", "age": 4',
    '{"patient_id": "a", "age": "4", "gen',
    '{"patient_id": "a"} and more',
    '{"patient_id": "a"}{"patient_id": "b"}',
    '{"patient_id": "a"},{"patient_id": "b"}',
    '{"patient_id": "a"}]}',
    '{"patient_id": "a",}',
    "{'patient_id': 'a'}",
    '{"patient_id": "a", "age": NaN, "complete": true}',
    '{"patient_id": "a", "age": 04}',
    '{"patient_id": "a", "note": "\\q"}',
    '{"patient_id":"a"}],"x":[',
    '],"values":[{"patient_id":"z"}',
    '{"patient_id":"a","age":5}],"complete":true}',
]


def bronze(spark, payloads):
    rows = [
        {"event_id": event_id, "ingested_at": NOW, PAYLOAD_COLUMN: payload}
        for event_id, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, BRONZE_EVENTS)


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    df = make_df(spark, [{"text": text} for text in TIMESTAMP_CASES], "text string")
    assert (
        dict(as_tuples(df.select("text", parse_iso_time(col("text")))))
        == TIMESTAMP_CASES
    )


def test_length_of_stay_truncates_timestamps_to_seconds(spark):
    cases = [
        (timestamp_at(0, 999_999), timestamp_at(50), 50.0),
        (timestamp_at(0), timestamp_at(50, -1), 50 - 1 / 3600),
        (timestamp_at(3), timestamp_at(1), -2.0),
        (datetime(1969, 12, 31, 23, 0, 0, 500_000), datetime(1970, 1, 1), 1.0),
        (datetime(2023, 10, 1, 1), datetime(2023, 10, 1, 5), 4.0),
        (timestamp_at(0), None, None),
    ]
    df = make_df(
        spark, [{"admission_time": a, "discharge_time": d} for a, d, _ in cases]
    )
    assert_same_rows(df.select("admission_time", "discharge_time", stay_hours()), cases)


def test_schema_drift_reports_json_types_and_counts_duplicate_keys_once(spark):
    fields = {
        "huge": ("1" + "0" * 50, "integer"),
        "whole": ("1.0", "decimal"),
        "power": ("1e2", "decimal"),
        "endless": ("1e999", "decimal"),
        "quoted": ('"1"', "string"),
        "braced": ('"{}"', "string"),
        "flag": ("false", "boolean"),
        "a.b": ("null", "null"),
        "": ("[]", "array"),
        "nested": ('{"x": 1, "x": 2}', "object"),
        "age": ('"last"', "string"),
    }
    members = ", ".join(f'"{name}": {value}' for name, (value, _) in fields.items())
    bronze_df = bronze(spark, [f'{{"age": 1, {members}}}', *INVALID_PAYLOADS])
    drift_df = feed_quality.find_schema_drift(bronze_df)
    assert_same_rows(
        drift_df.select("field_name", "json_type", "event_count", "is_declared"),
        [
            (name, json_type, 1, name == "age")
            for name, (_, json_type) in fields.items()
        ],
    )
