"""Predict toxicity severity grades with cumulative-link ordinal regression.

A linear model over hashed words and stems scores each text, and ordered thresholds map the score
to a grade: ``P(grade > g) = sigmoid(score - threshold[g])`` (McCullagh, "Regression models for
ordinal data", 1980). All thresholds share the weights, so rare severe grades benefit from milder
examples. Each feature is the square root of a relative term frequency, so the score reflects the
density of abusive language rather than text length.

Null texts and texts without words are non-toxic, as are all texts if no training example is toxic.
Examples with a null or negative grade are ignored, and duplicates count once. Ties resolve to the
lower grade. Empty input returns an empty result.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, xxhash64

from wardflow.llm.batches import BatchTransform, add_columns, broadcast_value
from wardflow.llm.bloom import bloom_prefilter
from wardflow.llm.ftrl import Ftrl, SparseRows, fit_linear_model
from wardflow.llm.words import hash_words
from wardflow.operators.joins import broadcast_if_small
from wardflow.scratch import checkpointed

FEATURE_BITS = 22
STEM_LENGTH = 4

# Weights are non-negative, so the model cannot learn that a topic or language is safe.
OPTIMISER = Ftrl(rate=60.0, l1=0.3, l2=0.0001, offset_rate=8.0, non_negative=True)

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"


@dataclass(frozen=True)
class CumulativeLogit:
    """Cumulative logit likelihood.

    The first offset is the lowest threshold; softplus maps the rest to the gaps between thresholds.
    """

    offsets: int
    outputs: int = 1

    @staticmethod
    def thresholds(offsets: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(offsets[:1], np.logaddexp(0, offsets[1:])), dtype=np.float64
        )

    def gradients(self, scores, offsets, labels):
        edges = np.concatenate([[-np.inf], self.thresholds(offsets), [np.inf]])
        lower, upper = edges[labels], edges[labels + 1]
        p_below = _sigmoid(lower - scores[:, 0])
        p_above = _sigmoid(scores[:, 0] - upper)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        edge_grads = np.bincount(labels, p_below + gap_term, len(edges))
        edge_grads -= np.bincount(labels + 1, p_above + gap_term, len(edges))
        offset_grads = np.cumsum(edge_grads[-2:0:-1])[::-1] * np.append(
            1, _sigmoid(offsets[1:])
        )
        return (p_above - p_below)[:, None], offset_grads


@dataclass(frozen=True)
class SeverityModel:
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        features = word_shares(texts)
        p_above = _sigmoid(features.times(self.weights) - self.thresholds)
        p_above[np.diff(features.bounds) == 0] = 0
        median = self.grades[(p_above > 0.5).sum(axis=1)]
        return (
            p_above @ np.diff(self.grades),
            median,
            p_above.max(axis=1, initial=0),
            median > 0,
        )


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 50_000,
    optimiser: Ftrl = OPTIMISER,
) -> SeverityModel:
    """Fit a model on ``docs`` joined to ``grades`` by ``doc_id``, where ``grade`` 0 is non-toxic.

    Each observed grade above 0 gets a threshold, and each threshold after the first adds two
    training passes to allow convergence. Training uses a sample of about ``max_examples`` rows.
    """
    grades = grades.select("doc_id", col("grade").cast("int")).filter(col("grade") >= 0)
    counts = dict(grades.groupBy("grade").count().collect())
    levels = sorted({0, *counts})
    if len(levels) == 1:
        return SeverityModel(
            np.array(levels), np.zeros((2**FEATURE_BITS, 1), "f4"), np.empty(0)
        )

    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sample = checkpointed(
        grades.filter(sample_key <= max_examples / sum(counts.values())).distinct()
    )
    examples = (
        bloom_prefilter(docs.select("doc_id", "text"), sample)
        .join(broadcast_if_small(sample), "doc_id")
        .withColumn("draw", xxhash64("text", "doc_id"))
        .withColumn("label", array_position(lit(levels), col("grade")) - 1)
    )
    likelihood = CumulativeLogit(offsets=len(levels) - 1)
    optimiser = replace(
        optimiser, passes=optimiser.passes + 2 * (likelihood.offsets - 1)
    )
    weights, offsets = fit_linear_model(
        examples,
        lambda: word_shares,
        2**FEATURE_BITS,
        likelihood,
        optimiser,
        few_repeats=True,
    )
    return SeverityModel(np.array(levels), weights, likelihood.thresholds(offsets))


def grade_by_density(docs: DataFrame, labels: DataFrame, levels: int = 3) -> DataFrame:
    """Derive an ordinal grade per ``doc_id`` from binary ``toxic`` labels.

    A binary model scores the density of abusive language in each toxic text, and the scores are
    bucketed by quantile into grades 1 to ``levels``. Texts labelled non-toxic get grade 0.
    """
    binary_grades = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    get_model = broadcast_value(docs, fit_severity_model(docs, binary_grades))
    toxic = binary_grades.filter("grade = 1")

    def make_transform() -> BatchTransform:
        weights = get_model().weights
        return lambda texts: word_shares(texts).times(weights).T

    candidates = bloom_prefilter(docs.select("doc_id", "text"), toxic)
    scored = add_columns(
        candidates, col("text"), "density double", make_transform, drop=["text"]
    )
    scored = checkpointed(scored.join(toxic, "doc_id", "left_semi"))
    quantiles = scored.approxQuantile(
        "density", [n / levels for n in range(1, levels)], 1e-5
    )
    grade = sum(
        ((col("density") > quantile).cast("int") for quantile in quantiles), lit(1)
    )
    return binary_grades.filter("grade = 0").union(scored.select("doc_id", grade))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the prediction columns, overwriting any with the same names, and drop ``text``.

    The columns are ``expected_severity``, the median ``grade``, ``toxic_probability`` (the
    probability of a grade above 0) and ``toxic`` (whether that probability exceeds 0.5).
    """
    get_model = broadcast_value(docs, model)
    schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return add_columns(
        docs, col("text"), schema, lambda: get_model().predict, drop=["text"]
    )


def word_shares(texts: pa.Array) -> SparseRows:
    """Return the square root of each hashed word's and stem's relative frequency in its text."""
    keys = []
    for normalise in (_normalise_words, _stem):
        hashes, bounds = hash_words(texts, normalise)
        rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
        keys.append(rows << FEATURE_BITS | hashes >> (64 - FEATURE_BITS))
    counts = SparseRows.tally(np.concatenate(keys), len(texts), FEATURE_BITS)
    return counts.with_unit_rows(np.sqrt(counts.values))


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def _stem(words: pa.Array) -> pa.Array:
    """Truncate words to a crude stem so the model generalises to unseen forms of an insult."""
    return pc.utf8_slice_codeunits(_normalise_words(words), 0, STEM_LENGTH)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
