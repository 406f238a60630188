"""Test that mixing keeps each source within one block of its target share at every slot."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
)
from wardflow.llm import mixing, pfair
from wardflow.llm.mixing import SourceWeights


def make_corpus_df(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        {"doc_id": doc_id, "source": source} for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, "doc_id long, source string")


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 7, "b": 5, None: 3, "c": 3, "d": 1},
        # Sorting by deadline alone would schedule the large source far ahead of its share.
        {"large": 20} | {f"small{i}": 2 for i in range(10)},
    ],
)
def test_blocks_are_scheduled_earliest_deadline_first_within_windows(spark, shares):
    docs = make_corpus_df(spark, dict.fromkeys(shares, 200))
    total = sum(shares.values())
    rows = (
        mixing.schedule_documents(docs, SourceWeights(shares), block_size=3)
        .orderBy("position")
        .collect()
    )
    assert (
        len({row.position for row in rows})
        == len({row.doc_id for row in rows})
        == docs.count()
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    blocks = list({row.slot: row for row in rows if row.in_mix}.values())
    counts = Counter()
    for slot, block in enumerate(blocks):
        assert block.slot == slot and block.block == counts[block.source]
        assert block.deadline == min(
            row.deadline for row in blocks[slot:] if row.release <= slot
        )
        counts[block.source] += 1
        assert all(
            abs(counts[source] - Fraction(shares[source] * (slot + 1), total)) < 1
            for source in shares
        )
    assert max(counts.values()) == 67


def test_mix_order_is_seeded_partition_invariant_and_uses_no_python_udfs(spark):
    docs = make_corpus_df(spark, {"a": 300, "b": 100})
    weights = SourceWeights({"a": 2, "b": 1})
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(mixing.mix_documents(docs, weights))
    )
    order = as_tuples(mixing.mix_documents(docs, weights))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert as_tuples(mixing.mix_documents(docs.repartition(5), weights)) == order
    assert as_tuples(mixing.mix_documents(docs, weights, seed=1)) != order
    assert Counter(source for _, source in order) == {"a": 208, "b": 100}


def test_tempering_downsamples_only_the_large_source(spark):
    docs = make_corpus_df(spark, {"large": 400, "b": 60, None: 30, "c": 9, "tiny": 1})
    weights = mixing.tempered_weights(docs, block_size=1)
    assert weights == SourceWeights(
        {"b": 60, "c": 9, "large": 200, "tiny": 1, None: 30}
    )
    counts = dict(
        as_tuples(mixing.mix_documents(docs, weights, 1).groupBy("source").count())
    )
    assert counts | {"large": 200} == weights.named
    assert abs(counts["large"] - 2 / 3 * sum(counts.values())) < 1


def test_smallest_sources_get_individual_weights(spark):
    sizes = {"large": 10_000} | {f"small{i}": 1 for i in range(100)}
    docs = make_corpus_df(spark, sizes)
    weights = mixing.tempered_weights(docs, temperature=1, block_size=1)
    assert set(weights.named) == set(sizes) and weights.others == 0
    assert mixing.mix_documents(docs, weights, 1).count() == 10_100


@pytest.mark.parametrize("weigh", ["tempered_weights", "tempered_table"])
def test_many_sources_stay_within_one_block_of_target_share(spark, weigh):
    docs = make_corpus_df(spark, {f"source{i}": 120 for i in range(300)})
    rows = mixing.schedule_documents(docs, getattr(mixing, weigh)(docs)).collect()
    assert {(row.weight, row.in_mix) for row in rows} == {(1 / 300, True)}
    assert sorted(row.position for row in rows) == list(range(36_000))
    assert set(Counter((row.source, row.slot // 300) for row in rows).values()) == {4}


def simulate_schedule(queues: dict, num_slots: int):
    period = sum(share * lanes for share, lanes in queues.items())
    counts = Counter()
    for slot in range(num_slots):
        rounds = {share: counts[share] // lanes for share, lanes in queues.items()}
        released = [
            share for share in queues if rounds[share] * period // share <= slot
        ]
        share = min(
            released, key=lambda s: (((rounds[s] + 1) * period + s - 1) // s, -s)
        )
        yield share, counts[share], slot
        counts[share] += 1


@pytest.mark.parametrize("range_slots", [1, 13, 64, 10_000])
def test_slot_assignment_by_range_matches_sequential_schedule(
    spark, monkeypatch, range_slots
):
    monkeypatch.setattr(pfair, "RANGE_SLOTS", range_slots)
    rng = random.Random(range_slots)
    queues = {rng.randint(1, 2**bits): rng.choice([1, 1, 2, 9]) for bits in range(10)}
    period = sum(share * lanes for share, lanes in queues.items())
    slots_df = pfair.assign_slots(spark, queues, period).orderBy("slot")
    assert as_tuples(slots_df) == list(simulate_schedule(queues, period))


def test_supports_period_much_longer_than_corpus(spark):
    queues = {10**18 + 3: 1, 3 * 10**17 + 1: 2, 10**16 + 7: 5}
    slots_df = pfair.assign_slots(spark, queues, 1_200).orderBy("slot")
    assert as_tuples(slots_df) == list(simulate_schedule(queues, 1_200))
    docs = make_corpus_df(spark, {"a": 5, "b": 5})
    weights = SourceWeights({"a": 10**18 + 1, "b": 10**18})
    assert [row.source for row in mixing.mix_documents(docs, weights, 1).collect()] == [
        "a",
        "b",
    ] * 5


def test_weights_table_gives_same_schedule_as_source_weights(spark, tiny_slices):
    sizes = {"large": 400, None: 9, "null": 9, "others": 30} | {
        f"s{i}": 9 for i in range(30)
    }
    docs = make_corpus_df(spark, sizes)
    expected_df = mixing.schedule_documents(docs, mixing.tempered_weights(docs))
    assert_same_rows(
        mixing.schedule_documents(docs, mixing.tempered_table(docs)), expected_df
    )
    with pytest.raises(Exception, match="weights must be whole"):
        mixing.schedule_documents(
            docs, spark.createDataFrame([("large", 0.5)], ["source", "weight"])
        )


def test_weight_rounding_loss_is_negligible_with_many_small_sources(spark):
    sizes = {"large": 10_000} | {f"small{i}": (6, 13)[i % 2] for i in range(2_000)}
    docs = make_corpus_df(spark, sizes)
    weights = mixing.tempered_weights(docs, temperature=1, block_size=1)
    assert mixing.mix_documents(docs, weights, 1).count() > 0.999 * sum(sizes.values())


def test_smaller_sources_are_fully_retained_in_large_corpus(spark):
    retained_sizes = {"small": 276} | {f"middle{i}": 4_000 for i in range(15)}
    docs = make_corpus_df(spark, retained_sizes | {"large": 16_000})
    schedule_df = mixing.schedule_documents(docs, mixing.tempered_weights(docs))
    counts = dict(as_tuples(schedule_df.where("in_mix").groupBy("source").count()))
    assert counts.pop("large") < 16_000 and counts == retained_sizes


def test_weights_equal_exact_block_counts_at_temperature_one(spark):
    # In floating point, 49 * (2 / 49) is less than 2.
    sizes = {"a": 2, "b": 96}
    assert (
        mixing.tempered_weights(
            make_corpus_df(spark, sizes), temperature=1, block_size=1
        ).named
        == sizes
    )


def test_fractional_weights_are_scaled_to_integers():
    assert SourceWeights({"web": 0.675, "books": 0.3}, others=0.025).by_lane() == [
        27,
        12,
        1,
    ]
    assert SourceWeights({"a": 1 / 3, "b": 2 / 3}).by_lane() == [1, 2, 0]


def test_handles_edge_case_rows_and_excluded_or_missing_sources(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (2, "excluded"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    docs = with_conflicting_columns(docs, "lane", "position", "rank", "whole")
    schedule_df = mixing.schedule_documents(
        docs, SourceWeights({"a": 1, "excluded": 0}), block_size=1
    )
    expected = [("a", n, True, "theirs") for n in range(4)]
    expected += [(source, None, False, "theirs") for source in ("excluded", None)]
    assert_same_rows(
        schedule_df.select("source", "position", "in_mix", "rank"), expected
    )
    assert_same_rows(mixing.mix_documents(docs, SourceWeights({}, others=1)), docs)
    assert mixing.mix_documents(docs, SourceWeights({"absent": 3, "a": 1})).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        mixing.schedule_documents(docs, SourceWeights({"a": 0}))
