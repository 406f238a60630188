"""Test top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df
from wardflow.llm.vector_search import ApproximationFile, search_top_k


def table(spark, rows, element_type: str):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return make_df(spark, records, f"vec_id long, embedding array<{element_type}>")


@pytest.mark.parametrize("kind, spread", [("long", 1), ("long", 10**8), ("double", 1)])
@pytest.mark.parametrize("components", [700, 30])
def test_sharded_search_matches_brute_force(spark, kind, spread, components):
    matrix = np.random.default_rng(spread).normal(0, spread, (400, 6))
    matrix = matrix.round().astype(int) if kind == "long" else matrix
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()), kind)
    expected = []
    for query_id in range(0, 400, 2):
        scores = sorted(zip((-matrix * matrix[query_id]).sum(1).tolist(), range(400)))
        top_k = [(n, -score) for score, n in scores if n != query_id][:4]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    result = search_top_k(
        vectors, vectors.filter("vec_id % 2 = 0"), 4, shard_components=components
    )
    assert_same_rows(result, expected)


def test_score_bounds_are_valid_and_prune_most_exact_reads(monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(4_000, 64))
    index = ApproximationFile.build(np.arange(4_000), matrix)
    exact_reads = []
    lower, upper = index.bounds(matrix[:50])
    assert (lower <= matrix[:50] @ matrix.T).all() and (
        matrix[:50] @ matrix.T <= upper
    ).all()

    original = ApproximationFile._read_scores
    monkeypatch.setattr(
        ApproximationFile,
        "_read_scores",
        lambda *args: exact_reads.extend(args[-1]) or original(*args),
    )
    index.search(matrix[:50], 5)
    assert 50 * 5 <= len(exact_reads) < 50 * 4_000 / 100


def test_handles_edge_case_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0])] * 2 + [(3, []), (4, [0.0, -1.0, 9.0])]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, "float"), "part", "score", "rank"
    )
    queries = vectors.filter("vec_id NOT BETWEEN 2 AND 4")
    assert_same_rows(
        search_top_k(vectors, queries, 5),
        [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -2.0)],
    )
    assert_same_rows(
        search_top_k(vectors, queries, 1, skip_own_id=False), [(1, 1, 1, 5.0)]
    )
    assert (
        search_top_k(queries, queries, 5).isEmpty()
        and search_top_k(vectors.limit(0), queries, 5).isEmpty()
    )
