"""Query edge-case tests on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date

import pytest

from tests.support import (
    NOW,
    append_parquet_file,
    assert_same_rows,
    timestamp_at,
    make_event,
)
from wardflow.plans.star import DEPARTMENTS, FACTS, PATIENTS, STAR_SCHEMAS
from wardflow.queries import QUERIES
from wardflow.schemas import BRONZE_EVENTS, PAYLOAD_COLUMN

SECOND_IN_HOURS = 1 / 3600
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

STAR_TABLES = {
    PATIENTS: (
        "surrogate_key patient_id gender age is_current",
        [(1, "a", "F", 100, True), (2, "b", "F", 9, False), (3, "c", None, 101, True)],
    ),
    DEPARTMENTS: (
        "surrogate_key department hospital_id",
        [(1, "ICU", 1), (2, "ICU", 2), (3, None, 1)],
    ),
    FACTS: (
        "fact_record_id patient_sk department_sk admission_date length_of_stay_hours"
        " is_currently_admitted bed_id",
        [
            (1, 1, 1, MONDAY, 50.0, True, 7),
            (2, 2, 2, MONDAY, 52.0, True, 7),
            (3, 2, 2, TUESDAY, -3.0, False, 8),
            (4, 1, 99, TUESDAY, 70.0, False, 8),
            (5, 3, 3, MONDAY, None, False, None),
            (6, 99, 1, MONDAY, 90.0, True, 1),
        ],
    ),
}
EXPECTED_STAR_RESULTS = {
    "kpi_bed_occupancy": [("F", 50.0), (None, None)],
    "kpi_bed_turnover_rate": [("F", 2.0), (None, None)],
    "kpi_patient_demographics": [("F", 2), (None, 0)],
    "kpi_avg_treatment_duration": [("ICU", "F", 33.0), (None, None, None)],
    "kpi_treatment_duration_summary": [("ICU", "F", 33.0), (None, None, None)],
    "kpi_patient_volume_trend": [
        (MONDAY, "F", 2),
        (TUESDAY, "F", 2),
        (MONDAY, None, 1),
    ],
    "kpi_department_inflow": [("ICU", "F", 2), (None, None, 0)],
    "kpi_overstay_patients": [("ICU", "F", 1)],
    "kpi_age_band_mix": [
        ("ICU", 100, 1, 1, 1 / 3, 50.0),
        ("ICU", 0, 2, 1, 2 / 3, 24.5),
        (None, None, 1, 0, 1.0, None),
    ],
    "overstay_worklist": [(2, 1, 2, "b", "ICU", 7, None, 52.0)],
}

# Covers an immediate transfer, gaps of exactly and just over six hours, and an overlapping stay.
JOURNEY_EVENTS = [
    make_event(1, "a", 0, 99),
    make_event(2, "a", 0, 10),
    make_event(3, "a", 10, 30, department=None, hospital_id=2),
    make_event(4, "a", 36, 66),
    make_event(
        5, "a", 72 + SECOND_IN_HOURS, 112 + SECOND_IN_HOURS, department="Surgery"
    ),
    make_event(6, "a", 80, 130, hospital_id=2),
]


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("star")
    for name, (columns, rows) in STAR_TABLES.items():
        records = [dict(zip(columns.split(), row)) for row in rows]
        append_parquet_file(folder / f"{name}.parquet", records, STAR_SCHEMAS[name])
    return str(folder)


@pytest.fixture
def on(spark, tmp_path):
    """Provide a factory that writes events to Parquet and returns a query runner for them."""

    def write_events(rows: list[dict]):
        append_parquet_file(tmp_path / "patient_events.parquet", rows)
        return lambda name, *columns: QUERIES[name](spark, str(tmp_path)).select(
            *columns or "*"
        )

    return write_events


@pytest.mark.parametrize("name", EXPECTED_STAR_RESULTS)
def test_star_schema_queries_match_expected_results(spark, star_dir, name):
    assert_same_rows(QUERIES[name](spark, star_dir), EXPECTED_STAR_RESULTS[name])


def test_cube_distinguishes_beds_by_hospital_and_null_groups_from_totals(
    spark, star_dir
):
    cube_df = QUERIES["kpi_drilldown_cube"](spark, star_dir).drop(
        "hospital_id", "gender"
    )
    assert_same_rows(
        cube_df.filter("rollup_level IN (5, 7)"),
        [
            (5, "ICU", 3, 2, 1, 33.0, 200 / 3, 1.0),
            (5, None, 1, 0, 0, None, None, None),
            (7, None, 4, 2, 1, 33.0, 200 / 3, 4 / 3),
        ],
    )


def test_gap_over_six_hours_starts_new_care_episode(on):
    run_query = on(JOURNEY_EVENTS)
    assert_same_rows(
        run_query("care_episodes"),
        [("a", timestamp_at(0), timestamp_at(66), 3, 2, "ICU", "ICU")]
        + [
            (
                "a",
                timestamp_at(72 + SECOND_IN_HOURS),
                timestamp_at(130),
                2,
                2,
                "Surgery",
                "ICU",
            )
        ],
    )
    expected_transfers = [
        ("ICU", None, 1, 1, 1.0, 0.0),
        (None, "ICU", 1, 1, 1.0, 360.0),
    ]
    assert_same_rows(run_query("department_transfer_matrix"), expected_transfers)
    assert_same_rows(
        run_query("department_pathways"), [("ICU", None, "ICU", 1, 20.0, False)]
    )
    assert_same_rows(
        run_query("overlapping_stays"),
        [(6, "a", timestamp_at(80), 2, 5, 1, 32 + SECOND_IN_HOURS)],
    )
    assert_same_rows(
        run_query(
            "stay_fact_build", "event_id", "report_count", "stay_number", "is_latest"
        ),
        [
            (2, 2, 1, False),
            (3, 1, 2, False),
            (4, 1, 3, False),
            (5, 1, 4, False),
            (6, 1, 5, True),
        ],
    )


def test_stay_length_interpolated_percentiles_and_peer_benchmark(on):
    run_query = on(JOURNEY_EVENTS)
    single_stay_rows = [
        (name, MONDAY, 1, *[hours] * 4)
        for name, hours in ((None, 20.0), ("Surgery", 40.0))
    ]
    icu_row = ("ICU", MONDAY, 3, 30.0, 46.0, 49.6, 50.0)
    assert_same_rows(run_query("stay_length_percentiles"), [icu_row, *single_stay_rows])
    expected_benchmarks = [(1, 3, 80.0, 100.0, 0.8), (2, 2, 70.0, 50.0, 1.4)]
    assert_same_rows(run_query("hospital_stay_benchmark"), expected_benchmarks)


def test_readmission_requires_gap_over_6_and_at_most_720_hours(on):
    gaps = [6, 6 + SECOND_IN_HOURS, 720, 720 + SECOND_IN_HOURS]
    index_stays = [make_event(n, f"p{n}", -50, -48, hospital_id=n) for n in range(4)]
    next_stays = [make_event(10 + n, f"p{n}", -48 + gap) for n, gap in enumerate(gaps)]
    too_recent_stay = make_event(20, "q", -50, -48 + SECOND_IN_HOURS)
    run_query = on([*index_stays, *next_stays, too_recent_stay])
    rates_df = run_query("readmission_rate_30d", "hospital_id", "readmission_rate")
    assert_same_rows(rates_df, [(0, 0.0), (1, 1.0), (2, 1.0), (3, 0.0)])


def test_census_counts_overstay_only_after_50_hours(on):
    run_query = on(
        [
            make_event(1, "a", 0, 52),
            make_event(2, "brief", 0.25, 0.75),
            make_event(3, "open", 0),
        ]
    )
    expected_hourly = [(timestamp_at(hour), 1, int(hour == 51)) for hour in range(52)]
    assert_same_rows(
        run_query("hourly_ward_census").drop("hospital_id", "department"),
        expected_hourly,
    )
    expected_daily = [
        (1, MONDAY, 2, 1, 1),
        (1, TUESDAY, 0, 0, 1),
        (1, date(2024, 1, 3), 0, 1, 0),
    ]
    assert_same_rows(run_query("daily_flow_balance"), expected_daily)


def test_bed_metrics_handle_overlapping_stays_and_week_boundary(on):
    intervals = [(160, 170), (165, 172), (172, 174), (176, 177), (180, 181)]
    run_query = on(
        [make_event(n, f"p{n}", *interval) for n, interval in enumerate(intervals)]
    )
    expected_weekly = [
        (1, week, 1, 8.0, 800 / 168) for week in (MONDAY, date(2024, 1, 8))
    ]
    assert_same_rows(run_query("bed_utilisation"), expected_weekly)
    assert_same_rows(
        run_query("bed_double_booking"),
        [(1, "p1", 1, 1, timestamp_at(165), 1, timestamp_at(170))],
    )
    assert_same_rows(run_query("bed_turnover_interval"), [(1, "ICU", 3, 2, 5 / 3, 3.0)])


def test_surge_requires_over_150_percent_of_four_week_baseline(on):
    admissions = [
        (hospital, day)
        for hospital in (3, 4)
        for day in [*range(28)] * 2 + [28] * hospital
    ]
    run_query = on(
        [
            make_event(n, f"p{n}", 24 * d + 23.9, hospital_id=h)
            for n, (h, d) in enumerate(admissions)
        ]
    )
    evaluated_days_df = run_query("admission_surge_days").filter(
        "baseline IS NOT NULL OR is_surge"
    )
    expected = [(3, 3, 15 / 7, 2.0, False), (4, 4, 16 / 7, 2.0, True)]
    assert_same_rows(evaluated_days_df.drop("admission_date"), expected)
    heatmap_df = run_query(
        "arrival_heatmap", "day_of_week", "hour_of_day", "admissions"
    )
    assert heatmap_df.count() == 168
    expected_cells = [(1, 23, 23)] + [(weekday, 23, 16) for weekday in range(2, 8)]
    assert_same_rows(heatmap_df.filter("admissions > 0"), expected_cells)


def test_nightly_history_uses_only_events_ingested_before_midnight(on):
    start_hour = 24 * 25
    original = make_event(1, "a", start_hour + 1, start_hour + 51)
    correction = make_event(
        2,
        "a",
        start_hour + 1,
        start_hour + 51 + SECOND_IN_HOURS,
        ingested_at=timestamp_at(start_hour + 24),
    )
    assert_same_rows(
        on([original, correction])("kpi_nightly_history").drop("department"),
        [
            (date(2024, 1, 27), 1, 1, 0),
            (date(2024, 1, 28), 1, 1, 1),
            (date(2024, 1, 29), 1, 0, 1),
        ],
    )


def test_scd2_history_deduplication_and_missing_value_fill(on):
    reports = [(0, None, 40)] * 2 + [
        (1, "NA", 40),
        (2, "F", 99),
        (2, None, None),
        (3, None, 40),
    ]
    run_query = on(
        [
            make_event(n, "a", report[0], gender=report[1], age=report[2])
            for n, report in enumerate(reports)
        ]
    )
    assert_same_rows(
        run_query(
            "scd2_history", "version_number", "age", "effective_from", "effective_to"
        ),
        [
            (1, 40, timestamp_at(0), timestamp_at(2)),
            (2, None, timestamp_at(2), timestamp_at(3)),
            (3, 40, timestamp_at(3), None),
        ],
    )
    deduplicated_df = run_query("dedup_events", "event_id", "copies")
    assert_same_rows(deduplicated_df, [(0, 2), (2, 1), (3, 1), (4, 1), (5, 1)])
    filled_df = (
        run_query("missing_value_fill")
        .filter("gender_filled OR age_filled")
        .drop("patient_id")
    )
    assert_same_rows(filled_df, [(4, "F", 99, True, True), (5, "F", 40, True, False)])


def test_snapshot_diff_reports_changes_ingested_in_last_week(on):
    last_week = {"ingested_at": timestamp_at(24 * 21)}
    old_events = [
        make_event(n, name, 0)
        for n, name in enumerate(["retried", "corrected", "returned"])
    ]
    new_events = [
        make_event(3, "retried", 0, **last_week),
        make_event(4, "corrected", 0, age=None, **last_week),
    ]
    new_events += [
        make_event(5, "returned", 9, **last_week),
        make_event(6, "new", 0, **last_week),
    ]
    assert_same_rows(
        on(old_events + new_events)(
            "gold_snapshot_diff", "change_type", "old_event_id", "new_event_id"
        ),
        [("corrected", 1, 4), ("new_admission", 2, 5), ("added", None, 6)],
    )


def test_data_quality_rules_use_inclusive_bounds(spark, tmp_path):
    def make_payload(hospital_id: int, age: int, admission_time: str) -> str:
        timestamps = {"admission_time": admission_time, "discharge_time": "2024-01-29"}
        return json.dumps(
            {"patient_id": "a", "hospital_id": hospital_id, "age": age} | timestamps
        )

    payloads = [
        make_payload(1, 100, "2024-01-29"),
        make_payload(1, 1, "2024-01-29"),
        "[]",
    ]
    payloads += [
        make_payload(2, 101, "2024-01-29T00:00:00.000001"),
        make_payload(2, 0, "soon"),
    ]
    rows = [
        {"event_id": n, "ingested_at": NOW, PAYLOAD_COLUMN: payload}
        for n, payload in enumerate(payloads)
    ]
    append_parquet_file(tmp_path / "bronze_events.parquet", rows, BRONZE_EVENTS)
    assert_same_rows(
        QUERIES["dq_profile"](spark, str(tmp_path)).drop("department"),
        [(1, 2, 0, 0, 0, 0, 0, 0, 0, 0), (2, 2, 0, 0, 1, 1, 1, 1, 0, 1)]
        + [(None, 1, 1, 1, 1, 0, 0, 1, 1, 0)],
    )
