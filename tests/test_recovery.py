"""Test recovery of quarantined payloads. All payloads, including corrupted ones, are synthetic."""

import json

from tests.support import as_tuples, timestamp_at, run_sql
from wardflow.plans.recovery import recover_events
from wardflow.queries import QUERIES
from wardflow.schemas import BRONZE_EVENTS, PAYLOAD_COLUMN


def test_recovered_events_are_unique_and_come_from_quarantine(spark, data_dir):
    reasons = dict(
        as_tuples(run_sql(data_dir, "SELECT event_id, reason FROM $quarantine_split"))
    )
    events = as_tuples(
        QUERIES["quarantine_recovery"](spark, data_dir).select("event_id", "remedy")
    )
    assert len(dict(events)) == len(events)
    assert {(reasons[event_id], remedy) for event_id, remedy in events} == {
        ("wrong_type", "retyped"),
        ("malformed", "unwrapped"),
        ("malformed", "closed"),
    }
