"""Test contact clusters and ward network metrics against brute-force implementations."""

from collections import Counter, defaultdict

from tests.support import (
    as_tuples,
    assert_same_rows,
    make_event,
    make_df,
    label_components,
    run_sql,
)
from wardflow.analytics import beds
from wardflow.queries import QUERIES


def compute_ward_hours_and_transfers(data_dir: str) -> tuple[dict, Counter]:
    hours, transfers = defaultdict(list), Counter()
    for hospital, department, length, is_transfer, *target in as_tuples(
        run_sql(data_dir, "$ward_moves")
    ):
        hours[hospital, department].append(length)
        if is_transfer:
            transfers[(hospital, department), tuple(target)] += 1
    return hours, transfers


def test_contact_clusters_match_brute_force(spark, data_dir):
    expected = label_components(as_tuples(run_sql(data_dir, "$touching_pairs")))
    assert_same_rows(QUERIES["bed_contact_clusters"](spark, data_dir), expected)


def test_contact_window_is_two_hours_inclusive_and_clusters_span_beds(spark):
    stays = [
        make_event(1, "b", 0, 100),
        make_event(2, "c", 1, 2),
        make_event(3, "d", 102, 110),
        make_event(4, "e", 112.001, 120),
        make_event(5, "d", 200, 210, bed_id=2),
        make_event(6, "a", 205, 206, bed_id=2),
        make_event(7, "f", 205, 206, bed_id=2, hospital_id=2),
    ]
    expected = [(patient_id, "a", 4) for patient_id in "abcd"] + [
        ("e", "e", 1),
        ("f", "f", 1),
    ]
    assert_same_rows(beds.find_contact_clusters(make_df(spark, stays)), expected)


def test_ward_pagerank_matches_power_iteration(spark, data_dir):
    wards, transfers = compute_ward_hours_and_transfers(data_dir)
    out_degree = Counter(source for source, _ in transfers.elements())
    in_degree = Counter(target for _, target in transfers.elements())
    rank = dict.fromkeys(wards, 1 / len(wards))
    for _ in range(300):
        teleport_mass = 0.15 + 0.85 * sum(
            rank[ward] for ward in wards if not out_degree[ward]
        )
        updated = dict.fromkeys(wards, teleport_mass / len(wards))
        for (source, target), count in transfers.items():
            updated[target] += 0.85 * rank[source] * count / out_degree[source]
        rank = updated
    expected = [
        (*ward, in_degree[ward], out_degree[ward], rank[ward]) for ward in wards
    ]
    assert_same_rows(QUERIES["ward_transfer_rank"](spark, data_dir), expected)


def test_expected_remaining_stay_matches_fixed_point_iteration(spark, data_dir):
    hours, transfers = compute_ward_hours_and_transfers(data_dir)
    out_degree = Counter(source for source, _ in transfers.elements())
    mean_hours = {ward: sum(lengths) / len(lengths) for ward, lengths in hours.items()}
    total_hours = mean_hours
    for _ in range(300):
        updated = dict(mean_hours)
        for (source, target), count in transfers.items():
            updated[source] += count * total_hours[target] / len(hours[source])
        total_hours = updated
    expected = [
        (
            *ward,
            len(lengths),
            out_degree[ward] / len(lengths),
            mean_hours[ward],
            total_hours[ward],
        )
        for ward, lengths in hours.items()
    ]
    assert_same_rows(QUERIES["expected_remaining_stay"](spark, data_dir), expected)
