"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, label_components
from wardflow.llm import near_dedup
from wardflow.llm.near_dedup import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from wardflow.llm.sketches import SimilarityConfig


def find_near_duplicates_brute_force(
    texts: list[str], config: SimilarityConfig
) -> list[tuple]:
    shingle_size = config.shingle_words
    threshold = Fraction(str(config.threshold))
    shingle_sets = []
    for words in (text.lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [(doc_id, doc_id) for doc_id in range(len(texts))]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            edges.append((left_id, right_id))
    return [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id, _ in label_components(edges)
    ]


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts near the similarity threshold: edited copies, chained edits and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for length, cluster_size, edit_limit in [
        (200, 70, 8),
        (1_500, 10, 70),
        (30, 10, 2),
        (3, 4, 2),
    ]:
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(edit_limit))
            for _ in range(cluster_size)
        ]
    texts.append(generate_words(rng, 120))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    boilerplate = generate_words(rng, 100)
    texts += [
        boilerplate + generate_words(rng, rng.randrange(3, 40)) for _ in range(60)
    ]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [
        (SimilarityConfig(), BLOCK_SHINGLES),
        (SimilarityConfig(3, 0.85), 2_000),
        (SimilarityConfig(2, 0.9, 32), 1),
    ],
)
def test_components_match_brute_force_for_any_block_size(
    spark, similarity, block_shingles
):
    texts = generate_near_duplicate_texts(block_shingles)
    result = find_near_duplicates(documents(spark, texts), similarity, block_shingles)
    assert_same_rows(result, find_near_duplicates_brute_force(texts, similarity))


def test_large_cluster_and_templated_pages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_link = near_dedup._link
    row_counts = []
    original = generate_words(rng, 100)
    template = generate_words(rng, 400)
    # Each variant is a near duplicate of the original, but not of any other variant.
    cluster = [original + generate_words(rng, 15) for _ in range(599)] + [original]
    pages = [template + generate_words(rng, rng.randrange(60, 90)) for _ in range(600)]
    monkeypatch.setattr(
        near_dedup,
        "_link",
        lambda *args: row_counts.append(args[0].count()) or original_link(*args),
    )
    docs = documents(spark, [" ".join(words) for words in cluster + pages])
    result = find_near_duplicates(docs, block_shingles=20_000).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(n, n if n >= 600 else 0) for n in range(1_200)])
    assert sum(row_counts[1:]) == 0 and row_counts[0] < 5 * 1_200


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(random.Random(1), 2_000)
    texts = [
        " ".join(span)
        for span in (words[:1000], words[:850], words[1000:], words[1000:1849])
    ]
    result = find_near_duplicates(documents(spark, texts), SimilarityConfig(1, 0.85))
    assert_same_rows(
        result.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(2), 100_000))
    expected_rows = [
        (1, "One two"),
        (1, "One two"),
        (3, None),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    expected_rows += [(None, "one two"), (7, "É"), (8, "é"), (9, long_text)]
    duplicate_rows = [(2, "one\tTWO "), (10, long_text + " more")]
    docs = documents(spark, expected_rows + duplicate_rows)
    docs = with_conflicting_columns(docs, "sketch", "cell", "group", "kept")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, [(*row, *["theirs"] * 5) for row in expected_rows])
