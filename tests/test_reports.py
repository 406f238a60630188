"""Test reports on small examples that can be verified by hand."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    as_tuples,
    assert_same_rows,
    timestamp_at,
    make_event,
    make_df,
    run_sql,
)
from wardflow.analytics import census, discharges, disclosure
from wardflow.functions.times import HOUR
from wardflow.models.nowcast import nowcast_admissions
from wardflow.plans.feed_quality import find_value_drift
from wardflow.plans.spellings import standardise
from wardflow.queries import QUERIES


def test_standardise_uses_most_frequent_spelling_and_converts_blanks_to_null(spark):
    composed = "P\u00e9diatrie"
    decomposed = "Pe\u0301diatrie"
    cases = [
        (("AB-1 ", "icu"), ("ab-1", "ICU")),
        (("ab-1", "ICU"), ("ab-1", "ICU")),
        (("ab-2", "ICU"), ("ab-2", "ICU")),
        ((" ", " ICU "), (None, "ICU")),
        (("\u00e9", decomposed), ("\u00e9", composed)),
        (("e", composed), ("e", composed)),
        (("e", composed), ("e", composed)),
        (("e", "PEDIATRIE"), ("e", composed)),
        (("", "  "), (None, None)),
        ((None, None), (None, None)),
    ]
    rows = [
        make_event(event_id, patient_id, 0, department=department)
        for event_id, ((patient_id, department), _) in enumerate(cases)
    ]
    assert_same_rows(
        standardise(make_df(spark, rows)).select(
            "event_id", "patient_id", "department"
        ),
        [(event_id, *expected) for event_id, (_, expected) in enumerate(cases)],
    )


def test_ongoing_stays_are_right_censored(spark):
    stays = [
        make_event(1, "a", 0, 2),
        make_event(2, "b", 0, 10),
        make_event(3, "c", 0, 40),
        make_event(4, "present", 95, 101),
        make_event(5, "no discharge reported", 0),
        make_event(6, "not yet admitted", 101, 105),
    ]
    curve_df = discharges.estimate_survival_curve(
        make_df(spark, stays), now=timestamp_at(100)
    )
    assert_same_rows(
        curve_df.select("stay_hour", "at_risk", "share_remaining", "chance_of_leaving"),
        [(2, 5, 4 / 5, 7 / 15), (5, 4, 4 / 5, 1 / 3), (10, 3, 8 / 15, 1 / 3)]
        + [(40, 2, 4 / 15, 1 / 2), (100, 1, 4 / 15, 0.0)],
    )
    forecast_df = discharges.forecast_discharges(
        make_df(spark, stays), now=timestamp_at(100)
    )
    assert_same_rows(forecast_df, [(1, "ICU", 2, 1, 1, 1 / 3)])


def test_bed_demand_excludes_peak_hours_within_tolerance(spark):
    stays_df = make_df(
        spark,
        [
            make_event(1, "a", 0, 200),
            make_event(2, "b", 10, 16),
            make_event(3, "c", 10, 15),
        ],
    )
    demand_df = census.estimate_bed_demand(
        stays_df, now=timestamp_at(100), period=100 * HOUR
    )
    assert_same_rows(demand_df, [(1, "ICU", 1.11, 3, 2)])


def test_peak_census_detects_sub_hour_peak(spark):
    long_stays = [make_event(n, f"long{n}", 0, 9) for n in range(2)]
    short_stays = [make_event(10 + n, f"brief{n}", 20.25, 20.5) for n in range(3)]
    sequential_stays = [
        make_event(20 + n, f"turn{n}", 15 + n / 10, 15 + (n + 1) / 10) for n in range(8)
    ]
    peak_df = census.compute_peak_census(
        make_df(spark, long_stays + short_stays + sequential_stays)
    )
    assert as_tuples(peak_df) == [(1, "ICU", 13, 3, timestamp_at(20.25))]


def test_value_drift_flags_only_recoded_field(spark):
    def get_gender(event_id: int) -> str:
        label = "Female" if event_id % 3 else "Male"
        return label[0] if event_id >= 800 and event_id % 2 == 0 else label

    rows = [
        make_event(n, "a", n, gender=get_gender(n), age=n % 7, hospital_id=n % 2)
        for n in range(999)
    ]
    drift_df = find_value_drift(make_df(spark, rows), since=timestamp_at(800)).filter(
        "is_drifting"
    )
    assert_same_rows(
        drift_df.select("hospital_id", "trait", "shifted_share"), [(0, "gender", 1.0)]
    )


def test_nowcast_adjusts_for_historical_reporting_delay(spark):
    historical = [
        make_event(n, f"p{n}", 1, ingested_at=timestamp_at(1 + 24 * n))
        for n in (0, 1, 2, 20)
    ]
    cutoff_hour = 24 * 30
    recent = [
        *[make_event(30 + n, f"x{n}", cutoff_hour - 30) for n in range(3)],
        make_event(40, "at a new hospital", cutoff_hour - 2, hospital_id=2),
        make_event(
            41,
            "not yet reported",
            cutoff_hour - 2,
            ingested_at=timestamp_at(cutoff_hour),
        ),
    ]
    # Three reports over days with expected completeness 3/4 + 1/2 + 1/4 imply two admissions a day.
    assert_same_rows(
        nowcast_admissions(
            make_df(spark, historical + recent), date(2024, 1, 31), days=3
        ),
        [
            (1, date(2024, 1, 28), 0, 0.75, 2 * 0.25**2),
            (1, date(2024, 1, 29), 3, 0.5, 3 + 0.5 * (3 + 0.5 * 2)),
            (1, date(2024, 1, 30), 0, 0.25, 2 * 0.75**2),
            (2, date(2024, 1, 28), 0, None, 0.0),
            (2, date(2024, 1, 29), 0, None, 0.0),
            (2, date(2024, 1, 30), 1, None, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "sizes, published",
    [([12, 10, 3], [(0, 12), (5, 13)]), ([10, 5, 5], [(0, 10), (5, 10)]), ([4, 5], [])],
)
def test_min_group_size_also_applies_to_residual_group(spark, sizes, published):
    departments = [str(index) for index, size in enumerate(sizes) for _ in range(size)]
    rows = [
        make_event(n, f"p{n}", 0, department=name) for n, name in enumerate(departments)
    ]
    counts_df = disclosure.compute_k_anonymous_counts(make_df(spark, rows))
    assert_same_rows(counts_df.select("withheld", "patient_count"), published)


def test_published_groups_are_generalised_until_k_anonymous(spark, data_dir):
    patients = []
    for row in run_sql(
        data_dir, "FROM $latest WHERE patient_id IS NOT NULL"
    ).to_pylist():
        age_band = row["age"] // 10 * 10 if 1 <= (row["age"] or 0) <= 100 else None
        month = row["admission_time"].date().replace(day=1)
        patients.append(
            (row["hospital_id"], month, row["gender"], age_band, row["department"])
        )

    expected, remaining = [], patients
    for withheld in range(6):
        sizes = Counter(quasi_ids[withheld:] for quasi_ids in remaining)
        publishable = {
            key
            for key, size in sizes.items()
            if size >= disclosure.MIN_GROUP_SIZE or not key
        }
        expected += [
            (withheld, *[None] * withheld, *key, sizes[key]) for key in publishable
        ]
        remaining = [
            quasi_ids
            for quasi_ids in remaining
            if quasi_ids[withheld:] not in publishable
        ]

    expected.sort(
        key=lambda row: [(value is not None, value) for value in (row[-1], *row)]
    )
    if expected[0][-1] < disclosure.MIN_GROUP_SIZE:
        expected[:2] = [(5, *[None] * 5, expected[0][-1] + expected[1][-1])]

    assert sum(row[-1] for row in expected) == len(patients)
    assert min(row[-1] for row in expected) >= disclosure.MIN_GROUP_SIZE
    assert_same_rows(QUERIES["publishable_patient_counts"](spark, data_dir), expected)
