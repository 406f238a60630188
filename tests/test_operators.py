"""Test generic operators against brute-force results on both regular and skewed code paths."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    as_tuples,
    assert_same_rows,
    make_df,
    label_components,
    settings,
)
from wardflow.operators import fixed_point
from wardflow.operators.align import align_to_schema, compare_schemas
from wardflow.operators.components import connected_components
from wardflow.operators.fixed_point import solve_fixed_point
from wardflow.operators.intervals import max_over_covering_intervals
from wardflow.operators.latest import earliest_by, latest_by
from wardflow.operators.ordering import (
    MIN_SLICE_ROWS_SETTING,
    SlicedWindow,
    lead_struct,
    max_before,
    lag_struct,
    sum_before,
)
from wardflow.schemas import ADMISSION


def test_latest_and_earliest_by_return_whole_rows_including_nulls(spark):
    rows = [("a", 1, "x"), ("a", 2, None), (None, 5, "y"), (None, 4, "z")]
    df = make_df(
        spark, [dict(zip("knv", row)) for row in rows], "k string, n int, v string"
    )
    assert_same_rows(latest_by(df, ["k"], ["n"]), [("a", 2, None), (None, 5, "y")])
    assert_same_rows(earliest_by(df, ["k"], ["n"]), [("a", 1, "x"), (None, 4, "z")])


@pytest.mark.parametrize("aligned", [False, True])
@pytest.mark.parametrize("slice_rows", ["1", "40", "100000"])
def test_scan_is_exact_regardless_of_slice_boundaries(spark, slice_rows, aligned):
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    rows = []
    for n in range(600):
        key = rng.choice(keys)
        value = rng.choice([None, rng.randrange(-n - 1, n + 1)])
        rows.append({"key": key, "n": n, "value": value})
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    expected = []
    for group in groups.values():
        neighbours = [None, *[{"value": row["value"]} for row in group], None]
        for index, row in enumerate(group):
            preceding = [
                prev["value"] for prev in group[:index] if prev["value"] is not None
            ]
            aggregates = (max(preceding, default=None), sum(preceding))
            expected.append(
                (row["n"], neighbours[index], neighbours[index + 2], *aggregates)
            )

    df = make_df(spark, rows, "key string, n int, value int").repartition(3)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        window = SlicedWindow(df, ["key"], ["n"], aligned)
    window_exprs = {
        "before": lag_struct("value"),
        "after": lead_struct("value"),
        "highest": max_before(col("value")),
        "total": sum_before(col("value")),
    }
    assert bool(window.cuts) == (slice_rows != "100000")
    assert_same_rows(
        window.scan(df, **window_exprs).select("n", *window_exprs), expected
    )


def test_sliced_window_splits_only_skewed_groups(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    df = spark.range(900_000).withColumn("key", key)
    window = SlicedWindow(df, ["key"], ["id"])
    sliced_df = window.scan(df, before=lag_struct("id"))
    slices = as_tuples(sliced_df.groupBy("key", window.slice_column).count())
    assert max(size for _, _, size in slices) < 50_000
    assert {
        key for key, count in Counter(key for key, _, _ in slices).items() if count > 1
    } == {-1}


@pytest.mark.parametrize("max_direct", [0, 20, 10_000])
def test_max_over_covering_intervals_matches_brute_force(
    spark, tiny_slices, max_direct
):
    rng = random.Random(5)
    keys = ["hot"] * 12 + ["a", "b", None]
    points = [
        {"id": n, "key": rng.choice([*keys, "alone"]), "time": rng.randrange(-5, 220)}
        for n in range(400)
    ]
    intervals = []
    for n in range(120):
        start = rng.randrange(200)
        length = rng.choice([-3, 0, 1, 1, 2, 5, 9, 40])
        bounds = {"start": start, "end": None if n % 40 == 0 else start + length}
        intervals.append(
            {"id": n, "key": rng.choice(keys), "value": rng.random(), **bounds}
        )
    expected = {}
    for point in points:
        for interval in intervals:
            covers = (
                interval["start"]
                <= point["time"]
                < (math.inf if interval["end"] is None else interval["end"])
            )
            if (
                covers
                and interval["key"] is not None
                and interval["key"] == point["key"]
            ):
                expected[point["id"]] = max(
                    interval["value"], expected.get(point["id"], 0)
                )

    result_df = max_over_covering_intervals(
        make_df(spark, points, "id long, key string, time int"),
        make_df(
            spark, intervals, "id long, key string, start int, end int, value double"
        ),
        max_direct,
    )
    assert_same_rows(result_df, expected.items())


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    hub = [("", f"s{n}") for n in range(200)]
    edges = chain + hub + [("x", "y"), ("y", "x"), ("x", "y"), ("alone", "alone")]
    rows = [{"node": node, "neighbour": neighbour} for node, neighbour in edges]
    edges_df = make_df(spark, rows, "node string, neighbour string")
    assert_same_rows(connected_components(edges_df), label_components(edges))


def test_fixed_point_handles_self_loop_cycle_and_isolated_node(spark):
    expected = {"a": 10.0, "b": 20.0, "c": 4.0, "idle": 0.0}
    weights = {("a", "a"): 0.1, ("a", "b"): 0.2, ("b", "a"): 0.1, ("c", "b"): 0.2}
    constants = {"a": 5.0, "b": 19.0, "c": 0.0, "idle": 0.0}
    nodes = [{"node": node, "constant": value} for node, value in constants.items()]
    edges = [
        {"node": a, "source": b, "weight": value} for (a, b), value in weights.items()
    ]
    result_df = solve_fixed_point(
        make_df(spark, nodes, "node string, constant double"),
        make_df(spark, edges, "node string, source string, weight double"),
    )
    assert_same_rows(result_df, expected.items())


def test_fixed_point_converges_in_few_blocks_on_weakly_damped_cycle(spark, monkeypatch):
    calls, run_block = [], fixed_point._run_block
    monkeypatch.setattr(
        fixed_point, "_run_block", lambda *args: calls.append(1) or run_block(*args)
    )
    nodes = [{"node": node, "constant": 1.0} for node in "ab"]
    edges = [{"node": a, "source": b, "weight": 0.999} for a, b in ("ab", "ba")]
    result_df = solve_fixed_point(
        make_df(spark, nodes, "node string, constant double"),
        make_df(spark, edges, "node string, source string, weight double"),
    )
    assert_same_rows(result_df, [("a", 1000.0), ("b", 1000.0)])
    assert len(calls) <= 4


def test_schema_alignment_handles_missing_extra_and_mistyped_columns(spark):
    df = spark.sql(
        "SELECT 'x' AS surplus, 7 AS Patient_ID, 3000000000 AS age, '12' AS bed_id,"
        " TIMESTAMP '2024-01-01 05:00:00+02:00' AS admission_time"
    )
    schema_diff = compare_schemas(df.schema, ADMISSION)
    assert schema_diff.missing == [
        "gender",
        "department",
        "discharge_time",
        "hospital_id",
    ]
    assert schema_diff.surplus == ["surplus"]

    aligned_df = align_to_schema(df, ADMISSION)
    assert aligned_df.schema.simpleString() == ADMISSION.simpleString()
    assert as_tuples(aligned_df) == [
        ("7", None, None, None, datetime(2024, 1, 1, 3), None, 12, None)
    ]
