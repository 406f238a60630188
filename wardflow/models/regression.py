"""Ridge and logistic regression on categorical features, trained on pre-aggregated data.

A single aggregation reduces the examples to a mean label and a count per feature combination,
which preserves the likelihood. MLlib then iterates over that small table. Every category seen in
training gets a coefficient; unseen and null categories are treated as average.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
)

from wardflow.scratch import checkpointed

# Regularization strength, in examples: shrinks rare categories and matters less as data grows.
L2_PENALTY = 3.0

_PRIOR_FEATURE = "prior"

Predictor = Callable[[DataFrame], DataFrame]


def fit_mean(train_df: DataFrame, features: Sequence[str], prior: float) -> Predictor:
    """Fit a ridge regression on ``label`` and return a transform that adds ``prediction``.

    With no training data, the prediction is ``prior``.
    """
    aggregated_df, encode = _prepare_training_data(train_df, features, prior)
    model = LinearRegression(
        solver="l-bfgs", **_get_estimator_params(aggregated_df)
    ).fit(aggregated_df)
    return lambda df: model.transform(encode(df))


def fit_probability(train_df: DataFrame, features: Sequence[str]) -> Predictor:
    """Fit a logistic regression and return a transform that adds ``prediction``.

    The prediction is the probability that the boolean ``label`` is true.
    """
    aggregated_df, encode = _prepare_training_data(train_df, features, prior=0.5)
    outcomes = expr(
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
    )
    model = LogisticRegression(**_get_estimator_params(aggregated_df)).fit(
        aggregated_df.select("features", outcomes)
    )
    probability = vector_to_array("probability")[1]
    return lambda df: model.transform(encode(df)).withColumn("prediction", probability)


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[str], prior: float
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return aggregated, weighted examples with feature vectors, and an encoder for new data."""
    tokens = array_compact(array(*[concat(lit(f"{name}="), name) for name in features]))
    observed_df = train_df.groupBy(*features).agg(
        avg(col("label").cast("double")).alias("label"), count("*").alias("weight")
    )
    # One pseudo-observation keeps the fit defined when the input is empty or all labels are equal.
    prior_df = train_df.sparkSession.range(0, 1, numPartitions=1).select(
        lit([_PRIOR_FEATURE]), lit(prior), lit(1)
    )
    aggregated_df = checkpointed(
        observed_df.select(tokens.alias("traits"), "label", "weight").union(prior_df)
    )
    vocab_size = aggregated_df.select(explode("traits")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    ).fit(aggregated_df)
    return vectorizer.transform(aggregated_df), lambda df: vectorizer.transform(
        df.withColumn("traits", tokens)
    )


def _get_estimator_params(aggregated_df: DataFrame) -> dict:
    reg_param = L2_PENALTY / aggregated_df.agg(F.sum("weight")).first()[0]
    return {"weightCol": "weight", "regParam": reg_param, "standardization": False}
