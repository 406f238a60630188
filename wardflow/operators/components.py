"""Connected components by iterative graph contraction.

Each iteration assigns every node to its lowest-ranked neighbour and rewrites the edges between
the resulting groups. With random ranks, any graph shrinks by a constant factor on average, so
even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). High-degree nodes need no special handling: their neighbours
are reduced by partial aggregation, and all joins are between materialized tables, which lets
adaptive query execution split skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wardflow.operators.joins import with_group_totals
from wardflow.scratch import checkpointed, staging


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as the columns ``node`` and ``neighbour``.

    Isolated nodes must be given as self-loops. The result has the columns ``node``,
    ``component`` (the component's smallest node) and ``size``.
    """
    with staging(edges.sparkSession) as stage:
        edges = stage(_canonicalize_edges(edges))
        assignments = []
        while not assignments or not edges.isEmpty():
            assignments.append(stage(_assign_min_neighbour(edges, len(assignments))))
            edges = stage(_contract_edges(assignments[-1], edges))

        labels_df = assignments.pop()
        for groups_df in reversed(assignments):
            labels_df = stage(_compose_labels(groups_df, labels_df))
        components_df = with_group_totals(
            labels_df,
            ["group"],
            spread_by="node",
            component=(F.min("node"), F.min),
            size=(count("*"), F.sum),
        )
        return checkpointed(components_df.select("node", "component", "size"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("node", "neighbour").alias("node"),
        greatest("node", "neighbour").alias("neighbour"),
    ).distinct()


def _node_rank(node_col: str, iteration: int) -> Column:
    """Return a node's sort key for the given iteration.

    The first iteration sorts by name, which resolves edges already pointing at their smallest
    node. Each random ordering is then used twice, since the second use merges all neighbours of
    a high-degree node.
    """
    node_hash = xxhash64(lit((iteration + 1) // 2), node_col) if iteration else lit(0)
    return struct(node_hash.alias("draw"), col(node_col).alias("name"))


def _assign_min_neighbour(edges: DataFrame, iteration: int) -> DataFrame:
    return (
        edges.withColumn(
            "lower",
            least(_node_rank("node", iteration), _node_rank("neighbour", iteration)),
        )
        .select(explode(array("node", "neighbour")).alias("node"), "lower")
        .groupBy("node")
        .agg(F.min("lower")["name"].alias("group"))
    )


def _contract_edges(groups_df: DataFrame, edges: DataFrame) -> DataFrame:
    for node_col in ("node", "neighbour"):
        edges = (
            edges.join(groups_df.toDF(node_col, "group"), node_col)
            .drop(node_col)
            .withColumnRenamed("group", node_col)
        )
    return _canonicalize_edges(edges.filter(col("node") != col("neighbour")))


def _compose_labels(groups_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Replace each node's group with that group's label from later iterations, if it has one."""
    return groups_df.join(labels_df.toDF("group", "merged"), "group", "left").select(
        "node", coalesce("merged", "group").alias("group")
    )
