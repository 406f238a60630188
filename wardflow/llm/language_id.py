"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample using FTRL with an elastic net penalty. Probabilities are calibrated by temperature scaling
on a holdout set (Guo et al., "On calibration of modern neural networks", 2017).

Texts are never truncated. A text that is null or has no letters is excluded from training and
predicted as ``und`` with score 0. Without training data, every text gets that prediction. Ties go
to the language that sorts first, duplicate texts count as one example, and empty input produces
empty output.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, when, xxhash64

from wardflow.llm.batches import (
    Batches,
    add_columns,
    limit_arrow_batch_size,
    split_batches,
    broadcast_value,
)
from wardflow.llm.columns import make_unique_column_name
from wardflow.llm.ftrl import Ftrl, SparseRows, fit_linear_model

UNDETERMINED = "und"
LONGEST_GRAM = 3
FEATURE_BITS = 18
OPTIMISER = Ftrl(rate=2.0, l1=0.01, l2=0.001, passes=2)
CALIBRATION_SHARE = 0.1
TEMPERATURES = np.geomspace(1 / 16, 16, 65)

# 2^32 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        return tf_idf(self.idf, texts).times(self.weights) + self.biases

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability. Null texts get ``und``."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return (
            np.where(is_valid, predictions, UNDETERMINED),
            probs.max(axis=1) * is_valid,
        )


@dataclass(frozen=True)
class Softmax:
    """The multinomial likelihood, with a score and a bias for each class."""

    outputs: int
    offsets: int

    def gradients(self, scores, offsets, labels):
        errors = np.exp(_log_softmax(scores + offsets))
        errors[np.arange(len(labels)), labels] -= 1
        return errors, errors.sum(axis=0)


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 5_000, optimiser: Ftrl = OPTIMISER
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang``, reading only ``text`` and ``lang``.

    The weights are fitted on a sample of about ``examples_per_language`` documents per language.
    """
    labelled_df = docs.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    if not counts:
        return LanguageModel([], np.empty(0), np.empty(0), np.empty(0))
    languages = list(counts)
    idf = _compute_idf(labelled_df, sum(counts.values()))

    label = array_position(lit(languages), col("lang")) - 1
    fractions = [min(1.0, examples_per_language / count) for count in counts.values()]
    sample_key = (xxhash64("draw") / 2.0**64 + 0.5) / get(
        lit(fractions), label.cast("int")
    )
    sample_df = labelled_df.withColumns(
        {"draw": xxhash64("text"), "label": label}
    ).filter(sample_key <= 1)
    # Languages with too few examples for a holdout set use all of them for training.
    can_split = col("lang").isin(
        [lang for lang in counts if counts[lang] * CALIBRATION_SHARE >= 2]
    )
    is_holdout = can_split & (sample_key < CALIBRATION_SHARE)

    get_idf = broadcast_value(docs, idf)
    weights, biases = fit_linear_model(
        sample_df.filter(~is_holdout),
        lambda: partial(tf_idf, get_idf()),
        len(idf),
        Softmax(len(languages), len(languages)),
        optimiser,
    )
    model = LanguageModel(languages, idf, weights, biases)
    return replace(
        model, temperature=calibrate_temperature(model, sample_df.filter(is_holdout))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite ``lang_pred`` and its probability ``score``, and drop ``text``."""
    get_model = broadcast_value(docs, model)
    output_ddl = "lang_pred string, score double"
    return add_columns(
        docs,
        _text_if_has_letter(),
        output_ddl,
        lambda: get_model().predict,
        drop=["text"],
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    """
    get_model = broadcast_value(docs, model)
    lang_col = make_unique_column_name(docs, "language")
    score_col = make_unique_column_name(docs, "score")
    output_ddl = f"{lang_col} string, {score_col} double"
    scored_df = add_columns(
        docs, _text_if_has_letter(), output_ddl, lambda: get_model().predict
    )
    allowed_languages = list(model.languages if languages is None else languages)
    is_accepted = col(lang_col).isin(allowed_languages) & (col(score_col) >= min_score)
    return scored_df.filter(is_accepted).drop(lang_col, score_col)


def count_grams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text after lowercasing and padding it with spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    codes = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    key_type = np.min_scalar_type(len(texts) << FEATURE_BITS)
    rows = np.repeat(
        np.arange(len(texts), dtype=key_type) << FEATURE_BITS, list(map(len, padded))
    )
    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for end_offset in range(LONGEST_GRAM):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + codes[end_offset:]
        ) * _HASH_MULTIPLIER
        end_rows = rows[end_offset:]
        keys.append(
            (end_rows | (hashes >> (32 - FEATURE_BITS)))[
                end_rows == rows[: len(end_rows)]
            ]
        )
    return SparseRows.tally(np.concatenate(keys), len(texts), FEATURE_BITS)


def tf_idf(idf: np.ndarray, texts: pa.Array) -> SparseRows:
    ngrams = count_grams(texts)
    return ngrams.with_unit_rows((1 + np.log(ngrams.values)) * idf[ngrams.features])


def calibrate_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Return the temperature that minimises log loss on ``text`` and ``label``, or 1 if no rows.

    Labels are smoothed as in Platt scaling, so that perfect accuracy on a small sample does not
    produce overconfident probabilities.
    """
    get_model = broadcast_value(examples, model)

    def compute_losses(batches: Batches) -> Iterator[pa.RecordBatch]:
        compute_logits = get_model().logits
        for batch in split_batches(batches, "text"):
            nll = -_log_softmax(
                compute_logits(batch["text"]) / TEMPERATURES[:, None, None]
            )
            sums = {
                "temperature": TEMPERATURES,
                "examples": np.full(len(TEMPERATURES), len(batch)),
                "labelled": nll[
                    :, np.arange(len(batch)), batch["label"].to_numpy()
                ].sum(1),
                "uniform": nll.mean(axis=2).sum(axis=1),
            }
            yield pa.record_batch(sums)

    smoothing = 1 / (F.sum("examples") + 2)
    best = (
        examples.select("text", "label")
        .distinct()
        .mapInArrow(
            compute_losses,
            "temperature double, examples long, labelled double, uniform double",
        )
        .groupBy("temperature")
        .agg(
            ((1 - smoothing) * F.sum("labelled") + smoothing * F.sum("uniform")).alias(
                "loss"
            )
        )
        .orderBy("loss", "temperature")
        .first()
    )
    return best.temperature if best else 1.0


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**FEATURE_BITS, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(counts, count_grams(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    counts_df = (
        limit_arrow_batch_size(docs)
        .select("text")
        .mapInArrow(count_doc_freqs, "feature long, docs long")
    )
    features, counts = counts_df.groupBy("feature").sum("docs").toArrow().columns
    doc_freqs = np.zeros(2**FEATURE_BITS)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _text_if_has_letter() -> Column:
    return when(_has_letter(), col("text"))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
