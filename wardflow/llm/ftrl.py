"""Sparse linear models on hashed text features, trained by follow-the-regularised-leader.

The update is FTRL-Proximal with L1 and L2 penalties (McMahan et al., "Ad click prediction", 2013).
The optimiser state holds the paper's ``z`` (adjusted gradient sum) and ``n`` (squared gradient
sum) accumulators.

Training is distributed by iterative parameter mixing (McDonald, Hall and Mann, 2010): in each
pass, every shard trains from the shared state and the resulting deltas are averaged. Shard
assignment and example order are derived from row hashes, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod

from wardflow.llm.batches import (
    add_columns,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from wardflow.operators.joins import broadcast_if_small
from wardflow.scratch import staging


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def tally(cls, keys: np.ndarray, num_rows: int, feature_bits: int) -> "SparseRows":
        """Build a count matrix from keys packed as ``row << feature_bits | feature``."""
        keys = np.sort(keys)
        runs = find_run_boundaries(keys)
        unique_keys = keys[runs[:-1]].astype(np.int64)
        bounds = np.searchsorted(unique_keys, np.arange(num_rows + 1) << feature_bits)
        return cls(
            bounds,
            unique_keys & (2**feature_bits - 1),
            np.diff(runs).astype(np.float32),
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row. The array must have one item per stored entry."""
        non_empty = np.diff(self.bounds) > 0
        sums = np.zeros((len(non_empty), *entries.shape[1:]), entries.dtype)
        sums[non_empty] = np.add.reduceat(entries, self.bounds[:-1][non_empty])
        return sums

    def with_unit_rows(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix of ``values`` with the same sparsity pattern and L2-normalised rows."""
        norms = np.sqrt(self.row_sums(values**2))
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.features] * self.values[:, None]).astype(
            np.float64
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[indices], self.values[indices]
        )


Featuriser = Callable[[pa.Array], SparseRows]


class Likelihood(Protocol):
    """A label likelihood with ``outputs`` linear scores and ``offsets`` unpenalised parameters."""

    outputs: int
    offsets: int

    def gradients(
        self, scores: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to the scores and offsets."""


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser settings. Each shard trains on at least ``steps`` mini-batches per pass."""

    rate: float
    l1: float
    l2: float
    smoothing: float = 0.1
    offset_rate: float = 0.5
    non_negative: bool = False
    passes: int = 3
    steps: int = 256
    batch_size: int = 16
    shard_bytes: int = 2**24

    def train_shard(
        self, shard: pa.RecordBatch, state: np.ndarray, likelihood: Likelihood
    ) -> np.ndarray:
        features = shard["features"]
        values = shard["values"]
        labels = shard["label"].to_numpy()
        matrix = SparseRows(
            *map(np.asarray, (features.offsets, features.values, values.values))
        )
        order = np.lexsort((labels, shard["draw"].to_numpy()))
        num_steps = max(self.steps, -(-len(order) // self.batch_size))
        state = state.copy()
        num_weights = state.shape[1] - likelihood.offsets
        offset_state = state[:, num_weights:]
        outputs = np.arange(likelihood.outputs)

        for batch_indices in np.resize(order, (num_steps, self.batch_size)):
            batch = matrix.take(batch_indices)
            active_ids, local_ids = np.unique(batch.features, return_inverse=True)
            index = active_ids[:, None].astype(np.int64) * len(outputs) + outputs
            weight_state = state[:, index]
            weights = self.weights(weight_state)
            offsets = self.offsets(offset_state)
            scores = batch._replace(features=local_ids).times(weights)
            score_grad, offset_grad = likelihood.gradients(
                scores, offsets, labels[batch_indices]
            )
            entry_grad = (
                np.repeat(score_grad, np.diff(batch.bounds), axis=0)
                * batch.values[:, None]
            )
            weight_grad = np.stack(
                [np.bincount(local_ids, g, len(active_ids)) for g in entry_grad.T],
                axis=1,
            )
            state[:, index] = weight_state + _compute_state_update(
                weight_state, weights, weight_grad, self.rate
            )
            offset_state += _compute_state_update(
                offset_state, offsets, offset_grad, self.offset_rate
            )
        return state

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the elastic net weights, which are exactly zero unless ``|z|`` exceeds ``l1``."""
        z, n = state
        thresholded = np.clip(z, -self.l1, None if self.non_negative else self.l1) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def offsets(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return -z * self.offset_rate / (self.smoothing + np.sqrt(n))


def fit_linear_model(
    examples: DataFrame,
    start_featuriser: Callable[[], Featuriser],
    feature_count: int,
    likelihood: Likelihood,
    optimiser: Ftrl,
    few_repeats: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``text`` and ``label``, returning the weights (features x outputs) and offsets.

    The ``draw`` column holds a hash that determines each example's shard and order. Examples are
    deduplicated so that a heavily duplicated one cannot fill a shard. Only the model is collected
    to the driver. ``few_repeats`` saves a shuffle of the texts when most examples are unique, and
    never changes the model.
    """
    spark = examples.sparkSession
    num_weights = feature_count * likelihood.outputs
    state = np.zeros((2, num_weights + likelihood.offsets), np.float32)
    with staging(spark) as stage:
        examples = examples.select("draw", "label", "text")
        examples = (
            _deduplicate_examples(examples, stage)
            if few_repeats
            else stage(examples.distinct())
        )
        num_rows, num_bytes = examples.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        rows_per_shard = optimiser.steps * optimiser.batch_size
        num_shards = (
            max(num_rows // rows_per_shard, (num_bytes or 0) // optimiser.shard_bytes)
            + 1
        )
        sharded_df = examples.repartitionById(
            num_shards, pmod("draw", lit(num_shards)).cast("int")
        )
        features_df = _with_features(sharded_df, start_featuriser).persist()
        try:
            for _ in range(optimiser.passes if num_rows else 0):
                deltas = _run_training_pass(features_df, state, likelihood, optimiser)
                for accumulator, name in zip(state, ("pull", "squares")):
                    accumulator[deltas["index"].to_numpy()] += (
                        deltas[name].to_numpy() / num_shards
                    )
        finally:
            features_df.unpersist()
    weights = optimiser.weights(state[:, :num_weights]).reshape(
        feature_count, likelihood.outputs
    )
    return weights, optimiser.offsets(state[:, num_weights:])


def _deduplicate_examples(
    examples: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage and deduplicate the examples, comparing only rows that share a ``draw`` hash."""
    staged_df = stage(examples)
    counts_df = staged_df.groupBy("draw").count()
    duplicate_keys_df = broadcast_if_small(
        stage(counts_df.filter(col("count") > 1).select("draw"))
    )
    deduplicated_df = stage(
        staged_df.join(duplicate_keys_df, "draw", "left_semi").distinct()
    )
    return staged_df.join(duplicate_keys_df, "draw", "left_anti").unionByName(
        deduplicated_df
    )


def _run_training_pass(
    df: DataFrame, state: np.ndarray, likelihood: Likelihood, optimiser: Ftrl
) -> pa.Table:
    state_bc = df.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            new_state = optimiser.train_shard(
                pa.concat_batches(batches), state_bc.value, likelihood
            )
            index = np.flatnonzero((new_state != state_bc.value).any(axis=0))
            z_delta, n_delta = np.ascontiguousarray(
                new_state[:, index] - state_bc.value[:, index]
            )
            yield pa.record_batch({"index": index, "pull": z_delta, "squares": n_delta})

    deltas_df = (
        df.mapInArrow(train_partition, "index long, pull float, squares float")
        .groupBy("index")
        .agg(F.sum("pull").alias("pull"), F.sum("squares").alias("squares"))
    )
    with staging(df.sparkSession) as stage:
        deltas = stage(deltas_df).toArrow()
    state_bc.destroy()
    return deltas


def _compute_state_update(
    state: np.ndarray, params: np.ndarray, gradient: np.ndarray, rate: float
) -> np.ndarray:
    """Return the increments to the ``z`` and ``n`` accumulators for one gradient."""
    n = state[1]
    sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / rate
    return np.stack([gradient - sigma * params, gradient**2])


def _with_features(
    examples: DataFrame, start_featuriser: Callable[[], Featuriser]
) -> DataFrame:
    def init_task():
        featurise = start_featuriser()

        def featurise_batch(texts: pa.Array) -> list[pa.Array]:
            bounds, features, values = featurise(texts)
            arrays = (features.astype(np.int32), values.astype(np.float32))
            return [pa.ListArray.from_arrays(bounds, array) for array in arrays]

        return featurise_batch

    output_ddl = "features array<int>, values array<float>"
    return add_columns(examples, col("text"), output_ddl, init_task, drop=["text"])
