"""Solve ``x = c + W x`` over a weighted graph, as used in PageRank and absorbing Markov chains."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from wardflow.operators.joins import broadcast_if_small
from wardflow.scratch import checkpointed
from wardflow.session import defaults

STEPS_PER_BLOCK = 12

# All iterations in a block are identical, so replanning after each would only add overhead.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}
_EDGES_PER_TASK = 1_000_000


def solve_fixed_point(
    constants_df: DataFrame, weights_df: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve for each node's ``value``: its constant plus the weighted values of its sources.

    ``constants_df`` has one row per ``node`` (a string) with its ``constant``; ``weights_df`` has
    at most one row per ``node`` and ``source`` with their ``weight``. All numbers must be
    non-negative, and the weights must attenuate values around every cycle.

    Each iteration is a join and a sum, and the state is checkpointed after every block of
    iterations. The convergence rate within a block is used to extrapolate the starting values for
    the next (Anderson acceleration). Iteration stops when the second half of a block changes no
    value by more than the relative ``tolerance``.
    """
    terms = checkpointed(_build_equation_terms(constants_df, weights_df))
    tasks = terms.count() // _EDGES_PER_TASK + 2
    state = terms.filter("node = source").select("node", col("constant").alias("value"))
    terms = broadcast_if_small(terms)
    delta = col("value") - col("middle")
    delta_diff = col("middle") - col("start") - delta
    last_accepted_residual = math.inf
    while True:
        state = _run_block(state, terms, tasks)
        num_unconverged, residual, step_size = state.agg(
            count_if(F.abs(delta) > tolerance * F.abs("value")),
            F.sum(delta * delta),
            try_divide(F.sum(delta * delta_diff), F.sum(delta_diff * delta_diff)),
        ).first()
        if not num_unconverged:
            return state.select("node", "value")
        # Extrapolation can diverge, so require the squared residual to halve between uses.
        if step_size and residual < last_accepted_residual / 2:
            state = state.withColumn("value", col("value") + step_size * delta)
            last_accepted_residual = residual


def _run_block(state: DataFrame, terms: DataFrame, tasks: int) -> DataFrame:
    """Run a block of iterations; return each node's ``start``, ``middle`` and final ``value``."""
    agg_exprs = [F.sum(col("weight") * col("value") + col("constant")).alias("value")]
    state = state.select("node", "value")
    for name in ("start", "middle"):
        state = state.withColumn(name, col("value"))
        agg_exprs.append(
            F.max(when(col("node") == col("source"), col(name))).alias(name)
        )
        for _ in range(STEPS_PER_BLOCK // 2):
            contributions_df = state.withColumnRenamed("node", "source").join(
                terms, "source"
            )
            state = (
                contributions_df.repartition(tasks, "node")
                .groupBy("node")
                .agg(*agg_exprs)
            )
    with defaults(state.sparkSession, _STATIC_PLAN_CONF):
        return checkpointed(state)


def _build_equation_terms(constants_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Build the terms of each node's equation.

    Self-loop weights are eliminated algebraically, and a self-loop row holds the constant.
    """
    is_self_loop = col("node") == col("source")
    self_weight = F.sum(when(is_self_loop, col("weight"))).over(
        Window.partitionBy("node")
    )
    constant_terms_df = constants_df.select(
        "node", col("node").alias("source"), "constant"
    )
    return (
        weights_df.unionByName(constant_terms_df, allowMissingColumns=True)
        .fillna(0.0, ["weight", "constant"])
        .select(
            "node",
            "source",
            when(is_self_loop, 0.0)
            .otherwise(col("weight") / (1 - self_weight))
            .alias("weight"),
            (col("constant") / (1 - self_weight)).alias("constant"),
        )
    )
