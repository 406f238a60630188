"""Test the language and severity models on held-out data. All texts and insults are synthetic."""

import random
import re
from contextlib import nullcontext
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
)
from wardflow.llm import ftrl, language_id, queries, toxicity
from wardflow.operators import joins
from wardflow.queries.dataset import table
from wardflow.scratch import staging

ALPHABETS = {"left": "abcdefg ", "right": "cdefghi ", "greek": "αβγδε "}


def make_random_text_df(spark, num_rows: int, num_chars: int, seed: int):
    rng = random.Random(seed)
    rows = [
        {"text": "x" + "".join(rng.choices(ALPHABETS[lang], k=num_chars)), "lang": lang}
        for lang in rng.choices(list(ALPHABETS), k=num_rows)
    ]
    return make_df(spark, rows, "text string, lang string")


def grades(spark, pairs):
    records = [{"doc_id": doc_id, "grade": grade} for doc_id, grade in pairs]
    return make_df(spark, records, "doc_id long, grade int")


@pytest.fixture(scope="module")
def babble_model(spark):
    return language_id.fit_language_model(make_random_text_df(spark, 300, 60, seed=1))


def test_language_id_accuracy_on_held_out_documents(spark, standard_dir):
    pred_df = queries.document_languages(spark, standard_dir)
    held_out_df = pred_df.filter("held_out").join(
        table(spark, standard_dir, "documents"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    assert pred_df.filter("score NOT BETWEEN 0 AND 1").isEmpty()


def test_language_scores_are_calibrated_on_ambiguous_texts(spark):
    model = language_id.fit_language_model(make_random_text_df(spark, 6_000, 5, seed=2))
    pred_df = language_id.identify_languages(
        make_random_text_df(spark, 3_000, 5, seed=3), model
    )
    accuracy, mean_score = pred_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert 0.85 < accuracy < 0.97 and abs(accuracy - mean_score) < 0.03


def test_training_is_partition_invariant_and_l1_penalty_zeroes_weights(
    spark, babble_model
):
    train_df = make_random_text_df(spark, 300, 60, seed=1).repartition(5)
    refit_model = language_id.fit_language_model(train_df)
    np.testing.assert_array_equal(refit_model.weights, babble_model.weights)
    l1_optimiser = replace(language_id.OPTIMISER, l1=1.0, shard_bytes=5_000)
    sparse_model = language_id.fit_language_model(train_df, optimiser=l1_optimiser)
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(babble_model.weights) / 2
    )


def test_mislabelled_duplicates_count_as_one_example(spark):
    duplicates_df = spark.range(50_000).selectExpr(
        "'hi ih hih' AS text", "'left' AS lang"
    )
    model = language_id.fit_language_model(
        make_random_text_df(spark, 300, 60, seed=1).union(duplicates_df), 10**6
    )
    pred_df = language_id.identify_languages(
        make_random_text_df(spark, 300, 60, seed=4), model
    )
    assert pred_df.filter("lang <> lang_pred").isEmpty()


def test_language_id_handles_edge_case_rows(spark, babble_model):
    expected = {
        None: "und",
        "": "und",
        "12 ?!": "und",
        "ΑΒΓ ΔΕ": "greek",
        "hi ih": "right",
    }
    expected["7 " * 400_000 + "abba bab aab " * 9] = "left"
    rows = [(None, text) for text in expected] * 2
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    pred_df = language_id.identify_languages(
        docs.withColumn("sent", col("text")), babble_model
    )
    assert_same_rows(pred_df.select("sent", "lang_pred"), [*expected.items()] * 2)
    assert pred_df.filter("(lang_pred = 'und') <> (score = 0)").isEmpty()
    greek_df = language_id.filter_by_language(docs, babble_model, languages=["greek"])
    assert_same_rows(greek_df, docs.filter("text = 'ΑΒΓ ΔΕ'"))
    counts = [
        language_id.filter_by_language(docs, babble_model, min_score).count()
        for min_score in (0, 0.5, 1)
    ]
    assert counts == [6, pred_df.filter("score >= 0.5").count(), 0]


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_training_with_zero_or_one_language(spark, lang, expected):
    rows = [{"text": "abc", "lang": lang}, {"text": None, "lang": "textless"}]
    model = language_id.fit_language_model(
        make_df(spark, rows, "text string, lang string")
    )
    pred_df = language_id.identify_languages(documents(spark, ["xyz"]), model)
    assert as_tuples(pred_df) == [(0, *expected)]


def test_features_are_independent_of_other_rows_in_batch():
    for featurise in (language_id.count_grams, toxicity.word_shares):
        row_features = featurise(pa.array(["ab", None, "cd e", "f"])).take(
            np.array([2])
        )
        np.testing.assert_equal(
            tuple(row_features), tuple(featurise(pa.array(["cd e"])))
        )


def test_ordinal_gradients_match_finite_differences():
    likelihood = toxicity.CumulativeLogit(offsets=3)
    rng = np.random.default_rng(1)
    labels = np.array([0, 1, 2, 3, 1])
    params = rng.normal(size=8)

    def loss(params: np.ndarray) -> float:
        cutpoints = np.r_[-np.inf, likelihood.thresholds(params[5:]), np.inf]
        cdf = 1 / (1 + np.exp(params[:5, None] - cutpoints))
        return -np.log(np.diff(cdf)[np.arange(5), labels]).sum()

    score_grad, offset_grad = likelihood.gradients(params[:5, None], params[5:], labels)
    numeric_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    np.testing.assert_allclose(
        np.r_[score_grad[:, 0], offset_grad], numeric_grad, atol=1e-6
    )


def test_severity_model_predicts_four_ordinal_grades_on_held_out_texts(spark):
    rng, scale = random.Random(1), [0, 1, 2, 5]
    levels = [rng.randrange(4) for _ in range(1_500)]
    insults = [
        rng.choices(["Blockhead!", "nitwit", "oaf,"], k=level**2) for level in levels
    ]
    docs = documents(
        spark, [" ".join(generate_words(rng, 40, 500) + words) for words in insults]
    )
    grades_df = grades(spark, [(n, scale[levels[n]]) for n in range(1_200)])
    model = toxicity.fit_severity_model(docs, grades_df)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    scored = toxicity.score_severity(docs.filter("doc_id >= 1200"), model).collect()
    assert np.mean([row.grade == scale[levels[row.doc_id]] for row in scored]) > 0.9
    assert (
        np.mean(
            [abs(row.expected_severity - scale[levels[row.doc_id]]) for row in scored]
        )
        < 0.2
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs, labels_df = (
        table(spark, str(data_root / "sf0.1"), name) for name in ("documents", "labels")
    )
    grades_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    model = toxicity.fit_severity_model(docs, grades_df.filter("doc_id % 4 > 0"))
    held_out_df = docs.join(
        grades_df.filter("doc_id % 4 = 0").toDF("doc_id", "truth"), "doc_id"
    )
    by_label = toxicity.score_severity(held_out_df, model).groupBy("truth")
    positive_rates = dict(as_tuples(by_label.agg(expr("avg(int(toxic))"))))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_grades_toxic_texts_by_abusive_word_density(spark):
    rng = random.Random(2)
    levels = [0, 0, 0, 1, 2, 3] * 100
    docs = documents(
        spark,
        [
            " ".join(generate_words(rng, 60, 50) + ["oaf"] * 2 * level**2)
            for level in levels
        ],
    )
    rows = [(n, int(level > 0)) for n, level in enumerate(levels)] + [
        (0, None),
        (-1, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, toxic int")
    grade_by_id = dict(as_tuples(toxicity.grade_by_density(docs, labels_df)))
    assert (
        len(grade_by_id) == 600
        and np.mean([grade_by_id[n] == level for n, level in enumerate(levels)]) > 0.95
    )


@pytest.mark.parametrize(
    "limit, is_shuffled", [(joins.MAX_BROADCAST_BYTES, False), (0, True)]
)
def test_small_label_sample_is_broadcast_to_avoid_shuffle(
    spark, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    docs = documents(spark, [(1, "you oaf"), (2, None), (3, "unrated"), (None, "oaf")])
    grades_df = grades(spark, [(1, 1), (1, 1), (1, 0), (2, 0), (None, 1), (99, 0)])
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(
            toxicity, "fit_linear_model", wraps=toxicity.fit_linear_model
        ) as fit_spy,
    ):
        toxicity.fit_severity_model(docs, grades_df)
        train_df = fit_spy.call_args.args[0].select("text", "label")
        assert (
            "Exchange hashpartitioning" in get_executed_plan(train_df)
        ) == is_shuffled
    assert set(as_tuples(train_df)) == {("you oaf", 1), ("you oaf", 0), (None, 0)}


def test_deduplication_shuffles_only_duplicate_texts(spark, monkeypatch):
    def stage_spy(df):
        if "text" in df.columns and re.search(
            r"hashpartitioning\(.*text", get_executed_plan(df)
        ):
            shuffled_rows.extend(as_tuples(df.select("text")))
        return stage(df)

    shuffled_rows = []
    docs = documents(spark, [(1, "you oaf"), (1, "you oaf"), (2, "you there")])
    with staging(spark) as stage:
        monkeypatch.setattr(ftrl, "staging", lambda _: nullcontext(stage_spy))
        toxicity.fit_severity_model(docs, grades(spark, [(1, 1), (2, 0)]))
    assert shuffled_rows == [("you oaf",)]


def test_severity_model_ignores_duplicate_and_unmatched_rows(spark):
    rows = [
        (1, "you oaf"),
        (1, "same id, other oaf"),
        (2, "you there"),
        (3, None),
        (4, ""),
    ]
    labels = [(1, 1), (2, 0), (2, 1), (3, 0), (4, 0)]
    inputs = [
        (rows, labels),
        (
            rows + rows[:1] * 500 + rows[2:] + [(None, "oaf")],
            labels * 2 + [(None, 1), (9, 0)],
        ),
    ]
    two_shard_optimiser = replace(toxicity.OPTIMISER, shard_bytes=40)
    baseline_model, noisy_model = (
        toxicity.fit_severity_model(
            documents(spark, doc_rows),
            grades(spark, grade_rows),
            100,
            two_shard_optimiser,
        )
        for doc_rows, grade_rows in inputs
    )
    assert baseline_model.weights.any()
    np.testing.assert_array_equal(noisy_model.weights, baseline_model.weights)
    np.testing.assert_array_equal(noisy_model.thresholds, baseline_model.thresholds)
    assert not toxicity.fit_severity_model(
        documents(spark, []), grades(spark, labels)
    ).weights.any()


@pytest.mark.parametrize("worst", [0, 1])
def test_severity_model_handles_edge_case_rows(spark, worst):
    rows = [
        (1, "you oaf"),
        (1, "you oaf"),
        (2, "you there"),
        (3, None),
        (4, " ?! "),
        (None, "oaf"),
    ]
    rows.append((5, "OAF, " * 200_000))
    docs = with_conflicting_columns(documents(spark, rows), "grade", "label", "draw")
    grades_df = grades(
        spark, [(1, worst), (2, 0), (2, 0), (3, None), (4, -1), (None, worst), (99, 0)]
    )
    scored_df = toxicity.score_severity(
        docs, toxicity.fit_severity_model(docs, grades_df)
    )
    expected = [
        (doc_id, worst * ("oaf" in (text or "").lower())) for doc_id, text in rows
    ]
    assert_same_rows(scored_df.select("doc_id", "grade"), expected)
