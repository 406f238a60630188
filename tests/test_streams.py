"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import random
import re
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    NOW,
    append_parquet_file,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_event,
    delete_last_commit,
    read_rows,
    run_sql,
    settings,
)
from wardflow.plans import star_audit
from wardflow.plans.star import DEPARTMENTS, FACTS, Star
from wardflow.queries import QUERIES, dataset
from wardflow.schemas import BRONZE_EVENTS, PATIENT_EVENTS, PAYLOAD_COLUMN
from wardflow.sources.table_folder import TableFolder
from wardflow.sources.tables import stream_table
from wardflow.streaming import (
    alerts,
    dashboard,
    feed_health,
    late_events,
    patient_state,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")


class FileStreamHarness:
    """Append files to a source one at a time, restarting the streaming query for each."""

    def __init__(self, spark, base_dir, start, schema=PATIENT_EVENTS):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.schema = schema
        self.output = str(base_dir / "output")

    def run(self, **options) -> TableFolder:
        stream_df = stream_table(self.spark, str(self.folder / "source"), self.schema)
        self.start(
            stream_df, self.output, str(self.folder / "state"), **options
        ).awaitTermination()
        return TableFolder(self.spark, self.output)

    def deliver(self, rows: list[dict], **options) -> TableFolder:
        append_parquet_file(self.folder / "source", rows, self.schema)
        return self.run(**options)

    def deliver_roughly(self, rows: list[dict]) -> TableFolder:
        """Deliver rows in uneven batches, with one empty and one replayed after a failure."""
        self.deliver(rows[:250])
        self.deliver(rows[250:400])
        delete_last_commit(self.folder / "state")
        self.deliver([])
        self.deliver(rows[400:-9])
        return self.deliver(rows[-9:])


def read_shuffled_rows(data_dir: str, name: str = "patient_events") -> list[dict]:
    rows = read_rows(data_dir, name)
    return random.Random(7).sample(rows, len(rows))


def make_table_reader(name: str):
    return lambda tables: tables.read(name)


ORDER_INDEPENDENT_JOBS = {
    "stream_sliding_inflow": (
        dashboard.start_ward_inflow,
        make_table_reader(dashboard.WARD_INFLOW),
    ),
    "stream_feed_sessions": (
        feed_health.start_feed_sessions,
        make_table_reader(feed_health.FEED_SESSIONS),
    ),
    "stream_bed_board": (
        dashboard.start_bed_board,
        partial(dashboard.read_bed_board, now=NOW),
    ),
    "stream_kpi_refresh": (
        partial(dashboard.start_department_figures, now=NOW),
        make_table_reader(dashboard.DEPARTMENT_FIGURES),
    ),
    "stream_overstay_alerts": (
        partial(alerts.start_overstay_alerts, now=NOW),
        partial(alerts.read_overstay_alerts, now=NOW),
    ),
    "stream_readmission_alerts": (
        alerts.start_readmission_alerts,
        make_table_reader(alerts.READMISSION_ALERTS),
    ),
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_output_is_independent_of_arrival_order_and_batching(
    spark, awkward_dir, tmp_path, name
):
    start, read = ORDER_INDEPENDENT_JOBS[name]
    tables = FileStreamHarness(spark, tmp_path, start).deliver_roughly(
        read_shuffled_rows(awkward_dir)
    )
    expected = run_sql(awkward_dir, f"FROM ${name}")
    assert_same_rows(read(tables).select(*expected.column_names), expected)


def count_files_per_partition(tables: TableFolder, name: str) -> list[int]:
    return [
        len(list(Path(path).glob("*.parquet")))
        for path in tables.locations(name).values()
    ]


def test_inflow_has_one_file_per_daily_partition_after_each_batch(spark, tmp_path):
    for patient_id in ("a", "b"):
        rows = [
            make_event(hour, patient_id, hour, hospital_id=hour % 7)
            for hour in range(72)
        ]
        source = append_parquet_file(
            tmp_path / "source", rows if patient_id == "a" else rows[::5]
        )
    stream_df = stream_table(spark, source, files_per_batch=1)
    output = str(tmp_path / "output")
    dashboard.start_ward_inflow(
        stream_df, output, str(tmp_path / "state")
    ).awaitTermination()
    for version in (1, 2):
        tables = TableFolder(spark, output, version)
        assert count_files_per_partition(tables, dashboard.WARD_INFLOW) == [1, 1, 1, 1]
    assert as_tuples(
        tables.read(dashboard.WARD_INFLOW).groupBy().sum("admissions")
    ) == [(4 * 87,)]


def test_inflow_handles_duplicates_nulls_and_empty_batches(spark, tmp_path):
    null_ward = {"hospital_id": None, "department": None}
    rows = [
        make_event(1, "a", 0),
        make_event(1, "a", 0),
        make_event(2, "", 0, admission_time=timestamp_at(6, -1)),
        make_event(3, None, 0),
        make_event(4, "no time", None),
        make_event(5, "a", 0, **null_ward),
    ]
    harness = FileStreamHarness(spark, tmp_path, dashboard.start_ward_inflow)
    assert harness.deliver([]).read(dashboard.WARD_INFLOW).isEmpty()
    harness.deliver(rows)
    tables = harness.deliver([*rows, make_event(6, "b", 1, **null_ward)])
    windows = [
        (timestamp_at(start), timestamp_at(start + 24)) for start in (-18, -12, -6, 0)
    ]
    expected = [
        (*ward, *window, 2) for ward in [(1, "ICU"), (None, None)] for window in windows
    ]
    assert_same_rows(tables.read(dashboard.WARD_INFLOW), expected)


def test_quality_counts_survive_restarts(spark, awkward_dir, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, feed_health.start_quality_monitor, BRONZE_EVENTS
    )
    tables = harness.deliver_roughly(read_shuffled_rows(awkward_dir, "bronze_events"))
    assert_matches_sql(
        tables.read(feed_health.HOURLY_QUALITY), awkward_dir, "$stream_dq_monitor"
    )


def assert_payloads_deduplicated(deduplicated_df, data_dir: str) -> None:
    bronze_rows = read_rows(data_dir, "bronze_events")
    assert_same_rows(
        deduplicated_df.select(PAYLOAD_COLUMN),
        {(row[PAYLOAD_COLUMN],) for row in bronze_rows},
    )
    originals = {
        (row[PAYLOAD_COLUMN], row["event_id"], row["ingested_at"])
        for row in bronze_rows
    }
    assert set(as_tuples(deduplicated_df)) <= originals


def test_stream_dedup_emits_each_payload_once(spark, data_dir):
    assert_payloads_deduplicated(QUERIES["stream_dedup"](spark, data_dir), data_dir)


@pytest.mark.parametrize("arrival", ["in order", "interleaved", "shuffled"])
def test_every_event_is_routed_as_timely_or_late(
    spark, awkward_dir, tiny_slices, tmp_path, arrival
):
    rows = read_rows(awkward_dir, "patient_events")
    orderings = {
        "in order": rows,
        "interleaved": rows[::2] + rows[1::2],
        "shuffled": read_shuffled_rows(awkward_dir),
    }
    tables = FileStreamHarness(
        spark, tmp_path, late_events.start_late_routing
    ).deliver_roughly(orderings[arrival])
    late_df = tables.read(late_events.LATE_EVENTS)
    expected = run_sql(awkward_dir, "$stream_late_event_routing")
    assert_same_rows(late_df.select(*expected.column_names), expected)
    routed_df = tables.read(late_events.TIMELY_EVENTS).unionByName(late_df)
    assert_same_rows(
        routed_df.drop("newest_admission"), dataset.events(spark, awkward_dir)
    )


def test_routing_shuffles_once_when_ids_follow_arrival_order(
    spark, tiny_slices, tmp_path, capsys
):
    rows = [make_event(n, "a", n / 4, hospital_id=n % 5) for n in range(400)]
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "8"}),
        mock.patch.object(
            late_events, "checkpointed", wraps=late_events.checkpointed
        ) as checkpoint_spy,
        mock.patch.object(
            TableFolder,
            "replace_parts",
            autospec=True,
            side_effect=TableFolder.replace_parts,
        ) as write_spy,
    ):
        tables = FileStreamHarness(
            spark, tmp_path, late_events.start_late_routing
        ).deliver(rows)
    for call in checkpoint_spy.call_args_list + write_spy.call_args_list:
        call.args[-1].select("*").explain("formatted")
    plans = capsys.readouterr().out
    assert len(re.findall(r"Exchange\nInput .*patient_id", plans)) == 1
    assert "BroadcastExchange" not in plans
    file_counts = count_files_per_partition(tables, late_events.TIMELY_EVENTS)
    assert len(file_counts) == 5 and sum(file_counts) <= 5 + 8


def test_routing_writes_one_file_per_day_with_non_contiguous_ids(
    spark, tiny_slices, tmp_path
):
    rows = [
        make_event(n, "a", 0, ingested_at=timestamp_at(24 * (n % 5)))
        for n in range(400)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        tables = FileStreamHarness(
            spark, tmp_path, late_events.start_late_routing
        ).deliver(rows)
    assert count_files_per_partition(tables, late_events.TIMELY_EVENTS) == [1] * 5
    assert_same_rows(
        tables.read(late_events.TIMELY_EVENTS).select("event_id"), zip(range(400))
    )


def test_routing_handles_duplicates_nulls_and_empty_batches(
    spark, tiny_slices, tmp_path
):
    first_batch = [make_event(1, "a", 100), make_event(2, None, 200, hospital_id=None)]
    second_batch = [
        make_event(3, "retried", 0),
        make_event(3, "retried", 0),
        make_event(4, "no times", None),
        make_event(5, None, 127, hospital_id=None),
        make_event(6, "", 128, hospital_id=None),
        make_event(7, "first of its hospital", 0, hospital_id=2),
        make_event(8, "retried", 300),
        make_event(8, "retried", 300),
        make_event(9, "a", 100),
    ]
    harness = FileStreamHarness(spark, tmp_path, late_events.start_late_routing)
    tables = [harness.deliver(rows) for rows in ([], first_batch, second_batch)][-1]
    timely_df, late_df = (
        tables.read(name).select("event_id", "newest_admission")
        for name in (late_events.TIMELY_EVENTS, late_events.LATE_EVENTS)
    )
    assert_same_rows(
        late_df,
        [
            (3, timestamp_at(100)),
            (3, timestamp_at(100)),
            (5, timestamp_at(200)),
            (9, timestamp_at(300)),
        ],
    )
    expected_timely = [
        (1, None),
        (2, None),
        (4, 100),
        (6, 200),
        (7, None),
        (8, 100),
        (8, 300),
    ]
    assert_same_rows(
        timely_df,
        [(event_id, timestamp_at(hours)) for event_id, hours in expected_timely],
    )


def test_past_day_batches_are_compacted_into_one_partition(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, late_events.start_late_routing)
    snapshots = [harness.deliver([make_event(hour, "a", hour)]) for hour in (1, 2, 30)]
    assert [
        len(tables.locations(late_events.TIMELY_EVENTS)) for tables in snapshots
    ] == [1, 2, 2]
    assert snapshots[-1].read(late_events.TIMELY_EVENTS).count() == 3


def test_star_upserts_preserve_integrity_and_keys_across_versions(
    spark, awkward_dir, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, partial(dashboard.start_star_upserts, now=NOW)
    )
    final_tables = harness.deliver_roughly(read_shuffled_rows(awkward_dir))

    def collect_keys(tables: TableFolder) -> set[tuple]:
        facts_df = tables.read(FACTS).select("fact_record_id", "patient_id")
        return {*as_tuples(facts_df), *as_tuples(tables.read(DEPARTMENTS))}

    for version in range(1, final_tables.version + 1):
        tables = TableFolder(spark, harness.output, version)
        assert collect_keys(tables) <= collect_keys(final_tables)
        findings = as_tuples(star_audit.check_integrity(Star(tables.read)))
        failed_checks = {
            check for check, count in findings if count and not check.endswith("_rows")
        }
        # These two failures come from the source events: no ward, or discharge before admission.
        assert failed_checks <= {"null_department_sk", "negative_stay"}

    star = Star(final_tables.read)
    result_df = star.with_patient(star.facts).fillna("NA", "gender")
    columns = "patient_id, gender, age, admission_time, discharge_time"
    expected_sql = f"SELECT {columns} FROM $stream_gold_refresh"
    assert_matches_sql(
        result_df.select(*columns.split(", ")), awkward_dir, expected_sql
    )


def test_overstay_alert_fires_without_new_events_and_is_retracted_by_correction(
    spark, tmp_path
):
    def get_alerted_patients(tables: TableFolder) -> list[tuple]:
        return as_tuples(tables.read(alerts.OVERSTAY_ALERTS).select("patient_id"))

    harness = FileStreamHarness(spark, tmp_path, alerts.start_overstay_alerts)
    stays = [
        make_event(1, "open", 0),
        make_event(2, "on time", 0, 50),
        make_event(3, "leaves early", 0, 90),
    ]
    assert get_alerted_patients(harness.deliver(stays, now=timestamp_at(10))) == []
    assert (
        get_alerted_patients(
            harness.deliver(
                [make_event(4, "leaves early", 0, 20)], now=timestamp_at(50)
            )
        )
        == []
    )
    assert get_alerted_patients(harness.run(now=timestamp_at(50, 1))) == [("open",)]
    assert (
        get_alerted_patients(
            harness.deliver([make_event(5, "open", 0, 49)], now=timestamp_at(60))
        )
        == []
    )


def test_late_arriving_stay_adds_one_readmission_alert_and_retracts_another(
    spark, tmp_path
):
    def deliver_and_read_alerts(rows: list[dict]) -> list[tuple]:
        active_alerts_df = harness.deliver(rows).read(alerts.READMISSION_ALERTS)
        return as_tuples(active_alerts_df.select("admission_time"))

    harness = FileStreamHarness(spark, tmp_path, alerts.start_readmission_alerts)
    assert deliver_and_read_alerts([make_event(1, "a", 60, 70)]) == []
    assert deliver_and_read_alerts([make_event(2, "a", 0, 10)]) == [(timestamp_at(60),)]
    assert deliver_and_read_alerts([make_event(3, "a", 30, 58)]) == [
        (timestamp_at(30),)
    ]


def test_kpis_reflect_department_changes_and_elapsed_discharge_times(spark, tmp_path):
    def deliver_and_read_kpis(rows: list[dict], hour: int):
        kpis_df = harness.deliver(rows, now=timestamp_at(hour)).read(
            dashboard.DEPARTMENT_FIGURES
        )
        return kpis_df.select("department", "patient_count", "admitted_count")

    harness = FileStreamHarness(spark, tmp_path, dashboard.start_department_figures)
    first_batch = [
        make_event(1, "a", 0, 10),
        make_event(2, "b", 0, 10, department="Surgery"),
    ]
    assert_same_rows(
        deliver_and_read_kpis(first_batch, 5), [("ICU", 1, 1), ("Surgery", 1, 1)]
    )
    assert_same_rows(
        deliver_and_read_kpis([make_event(3, "b", 12, 30)], 15), [("ICU", 2, 1)]
    )


@pytest.fixture
def four_buckets(monkeypatch):
    monkeypatch.setattr(patient_state, "PATIENT_BUCKETS", 4, raising=False)


def test_kpi_state_is_updated_once_per_changed_bucket(spark, tmp_path, four_buckets):
    def count_state_updates(rows: list[dict]) -> int:
        stream_df = stream_table(
            spark, append_parquet_file(tmp_path / "source", rows), PATIENT_EVENTS
        )
        query = dashboard.start_department_figures(
            stream_df, output, str(tmp_path / "state")
        )
        query.awaitTermination()
        return sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )

    output = str(tmp_path / "output")
    assert count_state_updates([make_event(n, f"p{n}", 10) for n in range(200)]) == 4
    assert count_state_updates([make_event(200, "p7", 20, department="Surgery")]) == 1
    assert (
        count_state_updates([make_event(201 + n, f"p{n}", 0) for n in range(200)]) == 0
    )
    kpis_df = TableFolder(spark, output).read(dashboard.DEPARTMENT_FIGURES)
    assert_same_rows(
        kpis_df.select("department", "patient_count"), [("ICU", 199), ("Surgery", 1)]
    )


def test_shared_bucket_tracks_latest_admission_per_patient(
    spark, tmp_path, four_buckets
):
    superseded = [
        make_event(9, "more digits", 0),
        make_event(-2, "negative", 0),
        make_event(2**62, "huge", 0),
        make_event(21, "", 0),
        make_event(31, 'é "quoted"', 0, admission_time=datetime.min),
        make_event(40, "no ward", 0),
    ]
    latest = [
        make_event(10, "more digits", 0),
        make_event(-1, "negative", 0),
        make_event(2**62 + 1, "huge", 0),
        make_event(20, "", 0, admission_time=timestamp_at(0, 1)),
        make_event(30, 'é "quoted"', 0, discharge_time=datetime.max),
        make_event(41, "no ward", 0, hospital_id=None),
    ]
    superseded = [row | {"department": "Surgery"} for row in superseded]
    scenarios = [
        [superseded, latest],
        [latest, superseded + latest],
        [latest + superseded],
    ]
    start = partial(dashboard.start_department_figures, now=NOW)
    for index, batches in enumerate(scenarios):
        harness = FileStreamHarness(spark, tmp_path / str(index), start)
        kpis_df = [harness.deliver(rows) for rows in batches][-1].read(
            dashboard.DEPARTMENT_FIGURES
        )
        counts_df = kpis_df.select("department", "patient_count", "admitted_count")
        assert_same_rows(counts_df, [("ICU", 5, 1)])


ASCENDING_EVENT_IDS = {
    "struct<enqueued_at:timestamp_ntz,msg_partition:int,msg_offset:bigint>": [
        (None, 11, 11),
        (timestamp_at(0), 9, 9),
        (timestamp_at(0), 9, 10),
        (timestamp_at(0), 10, 0),
        (timestamp_at(0, 1), 0, 0),
    ],
    "decimal(38)": [9, 10, 10**30, 10**30 + 1],
    "string": ["a", "a b", "b"],
}


@pytest.mark.parametrize("kind", ASCENDING_EVENT_IDS)
def test_struct_decimal_and_string_event_ids_break_admission_ties(
    spark, tmp_path, kind
):
    def make_events(ids: list, department: str) -> list[dict]:
        return [
            make_event(event_id, f"p{n}", 0, department=department)
            for n, event_id in enumerate(ids)
        ]

    ids = ASCENDING_EVENT_IDS[kind]
    earlier = make_events(ids[:-1], "Surgery")
    later = make_events(ids[1:], "ICU")
    schema = StructType([*StructType.fromDDL(f"event_id {kind}"), *PATIENT_EVENTS[1:]])
    harness = FileStreamHarness(
        spark, tmp_path, dashboard.start_department_figures, schema
    )
    harness.deliver(earlier)
    for rows in (later + earlier, earlier):
        kpis_df = harness.deliver(rows).read(dashboard.DEPARTMENT_FIGURES)
        assert_same_rows(
            kpis_df.select("department", "patient_count"), [("ICU", len(later))]
        )


def test_late_event_merges_two_feed_sessions(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, feed_health.start_feed_sessions)
    before_merge = harness.deliver([make_event(1, "a", 0), make_event(2, "a", 4)])
    assert before_merge.read(feed_health.FEED_SESSIONS).count() == 2
    after_merge = harness.deliver([make_event(3, "a", 2)])
    assert as_tuples(after_merge.read(feed_health.FEED_SESSIONS)) == [
        (1, timestamp_at(0), timestamp_at(4), 3)
    ]


def test_second_stream_to_same_sink_is_not_treated_as_replay(spark, tmp_path):
    for name in ("first", "second"):
        harness = FileStreamHarness(
            spark, tmp_path / name, feed_health.start_feed_sessions
        )
        harness.output = str(tmp_path / "shared")
        tables = harness.deliver([make_event(1, name, 0)])
    assert as_tuples(tables.read(feed_health.FEED_SESSIONS)) == [
        (1, timestamp_at(0), timestamp_at(0), 2)
    ]


def test_starting_stream_does_not_modify_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    FileStreamHarness(spark, tmp_path, dashboard.start_bed_board).deliver(
        [make_event(1, "a", 0)]
    )
    assert spark.conf.getAll == original_conf
