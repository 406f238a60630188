"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import defaultdict

from pyspark.sql.functions import col, when

from tests.support import as_tuples, assert_same_rows, run_sql
from wardflow.analytics import estimates
from wardflow.plans.feed_quality import sample_for_audit
from wardflow.queries import QUERIES, dataset


def assert_estimates_within_tolerance(result, exact) -> None:
    """Assert that group keys match and the last column is within 5% or 3, whichever is larger."""
    actual, expected = (
        {row[:-1]: row[-1] for row in as_tuples(rows)} for rows in (result, exact)
    )
    assert actual.keys() == expected.keys()
    for group, count in expected.items():
        assert abs(actual[group] - count) <= max(3, 0.05 * count), group


def test_distinct_patients(spark, data_dir):
    exact = run_sql(data_dir, "$exact_distinct_patients")
    assert_estimates_within_tolerance(
        QUERIES["approx_distinct_patients"](spark, data_dir), exact
    )


def test_rolling_patients(spark, data_dir):
    exact = run_sql(data_dir, "$exact_rolling_patients")
    assert_estimates_within_tolerance(
        QUERIES["approx_rolling_patients"](spark, data_dir), exact
    )


def test_stay_quantiles(spark, data_dir):
    lengths_by_ward = {
        row[:2]: row[2] for row in as_tuples(run_sql(data_dir, "$sorted_ward_lengths"))
    }
    result = as_tuples(QUERIES["approx_stay_quantiles"](spark, data_dir))
    assert {row[:3] for row in result} == {
        (*ward, len(values)) for ward, values in lengths_by_ward.items()
    }
    for hospital, department, count, *quantiles in result:
        lengths = lengths_by_ward[hospital, department]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count) + 1)
            assert lengths[min_rank - 1] <= estimate <= lengths[max_rank - 1]


def test_finds_frequent_patients_despite_hash_collisions(spark):
    row_id = col("id")
    patient_id = when(row_id % 3 == 0, -1).when(row_id < 15_000, -2).otherwise(row_id)
    events = spark.range(500_000).select(
        row_id.alias("event_id"), patient_id.alias("patient_id")
    )
    expected = [(-1, 166_667, 500_000), (-2, 10_000, 500_000)]
    assert_same_rows(estimates.find_frequent_patients(events, one_in=50), expected)


def test_audit_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    strata = {
        row[:2]: row[2] for row in as_tuples(run_sql(data_dir, "$sorted_ward_events"))
    }
    sample = as_tuples(QUERIES["audit_sample"](spark, data_dir))

    draws, positions = defaultdict(dict), []
    for hospital, department, draw_number, event_id, size, weight in sample:
        stratum = strata[hospital, department]
        assert size == len(stratum) and weight == size / min(size, 20)
        draws[hospital, department][event_id] = draw_number
        positions.append((stratum.index(event_id) + 0.5) / size)
    for ward, stratum in strata.items():
        assert sorted(draws[ward].values()) == list(range(1, min(len(stratum), 20) + 1))
    assert abs(sum(positions) / len(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))

    repartitioned = dataset.events(spark, data_dir).repartition(5, "age")
    assert_same_rows(sample_for_audit(repartitioned), sample)
