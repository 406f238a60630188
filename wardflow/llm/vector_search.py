"""Exact top-k inner product search using vector-approximation files (VA-files).

Vectors are hash-partitioned into shards of bounded size. A shard's VA-file quantises every
component to a grid cell index (Weber, Schek and Blott, 1998). Scanning the cells gives a lower and
an upper bound on each score. Exact vectors are then scored in descending order of upper bound
(the lower bound on their distance) until no remaining candidate can enter the top k.

Queries are batched into blocks of bounded size. Each task searches several shards for several
blocks, which limits the replication of both, and emits only k results per query. Neither table is
broadcast or collected.

Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors
are zero-padded. Ties go to the smaller ``vec_id``, and duplicate rows count once. Integer vectors
give exact integer scores as long as those fit in 64 bits. Other columns are ignored, and empty
input returns no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wardflow.llm.batches import concat_ranges
from wardflow.operators.joins import get_salt_count

CELLS = 64
SHARD_COMPONENTS = 2**18
PARTS_PER_TASK = 16
BOUNDS_BATCH_SIZE = 2**19
MAX_TASKS = 2**20

# Widen the bounds by this fraction of the largest possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Search results as parallel arrays of query index, vector id and score.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class ApproximationFile(Vectors):
    """Vectors and their quantised ``cells``, with a grid origin and cell width per dimension."""

    cells: np.ndarray
    origins: np.ndarray
    widths: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ApproximationFile":
        origins = vectors.min(axis=0).astype(np.float64)
        widths = (vectors.max(axis=0) - origins) / CELLS
        cells = np.minimum(
            (vectors - origins) / np.where(widths > 0, widths, 1), CELLS - 1
        )
        return cls(ids, vectors, cells.astype(np.uint8), origins, widths)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query and each vector's cell."""
        midpoint = (queries * self.widths) @ (self.cells.T + 0.5) + (
            queries @ self.origins
        )[:, None]
        radii = self.widths / 2 + _ROUNDING_TOLERANCE * (
            np.abs(self.origins) + CELLS * self.widths
        )
        margin = (np.abs(queries) @ radii)[:, None]
        return midpoint - margin, midpoint + margin

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> Hits:
        """Return the top ``k`` hits for each query."""
        queries = queries[:, : len(self.widths)]
        queries = np.pad(queries, [(0, 0), (0, len(self.widths) - queries.shape[1])])
        query_idx, vector_idx, upper_bounds = self._candidates(queries, k, exclude_ids)
        rank = _rank_within_groups(query_idx)

        top_hits = (query_idx[:0], self.ids[:0], self.vectors[:0, 0])
        kth_score = np.full(len(queries), -np.inf)
        n_read = 0
        while (
            is_pending := (rank >= n_read) & (upper_bounds >= kth_score[query_idx])
        ).any():
            n_read = max(k, 2 * n_read)
            query_rows = query_idx[is_pending & (rank < n_read)]
            vector_rows = vector_idx[is_pending & (rank < n_read)]
            new_hits = (
                query_rows,
                self.ids[vector_rows],
                self._read_scores(queries, query_rows, vector_rows),
            )
            query_rows, _, scores = top_hits = _select_top_k_hits(
                [top_hits, new_hits], k
            )
            is_kth = _rank_within_groups(query_rows) == k - 1
            kth_score[query_rows[is_kth]] = scores[is_kth]
        return top_hits

    def _candidates(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None
    ) -> tuple:
        """Return vectors that could reach the top k, sorted by query and descending upper bound."""
        lower, upper = self.bounds(queries)
        is_allowed = True if exclude_ids is None else exclude_ids[:, None] != self.ids
        kth = max(len(self.ids) - k, 0)
        kth_lower_bound = np.partition(np.where(is_allowed, lower, -np.inf), kth)[
            :, [kth]
        ]
        query_idx, vector_idx = np.nonzero(is_allowed & (upper >= kth_lower_bound))
        upper_bounds = upper[query_idx, vector_idx]
        order = np.lexsort((-upper_bounds, query_idx))
        return query_idx[order], vector_idx[order], upper_bounds[order]

    def _read_scores(
        self, queries: np.ndarray, query_rows: np.ndarray, vector_rows: np.ndarray
    ) -> np.ndarray:
        n_batches = len(vector_rows) * len(self.widths) // BOUNDS_BATCH_SIZE + 1
        batches = zip(
            np.array_split(query_rows, n_batches),
            np.array_split(vector_rows, n_batches),
        )
        return np.concatenate(
            [(queries[q_idx] * self.vectors[v_idx]).sum(1) for q_idx, v_idx in batches]
        )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``shard_components`` is the approximate
    number of vector components per shard or query block; it does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    shards, n_shards = _pack_vectors(
        vectors, dtype, shard_components, ApproximationFile.build
    )
    query_blocks, n_blocks = _pack_vectors(queries, dtype, shard_components, Vectors)

    def search_cogroup(shard_table: pa.Table, block_table: pa.Table) -> pa.Table:
        if not len(shard_table) or not len(block_table):
            return pa.table({})
        va_files = list(_unpack_vectors(shard_table, ApproximationFile))
        hits = []
        step = BOUNDS_BATCH_SIZE // max(len(file.ids) for file in va_files) + 1
        for block in _unpack_vectors(block_table, Vectors):
            for start in range(0, len(block.ids), step):
                ids, batch = (
                    block.ids[start : start + step],
                    block.vectors[start : start + step],
                )
                shard_hits = [
                    file.search(batch, k, ids if skip_own_id else None)
                    for file in va_files
                ]
                query_rows, *hit_columns = _select_top_k_hits(shard_hits, k)
                hits.append(
                    pa.table(
                        [ids[query_rows], *hit_columns], ["query_id", "vec_id", "score"]
                    )
                )
        return pa.concat_tables(hits)

    # Assign several shards to one task only when the shard count exceeds the cluster's parallelism.
    group_counts = {
        "shards": max(
            -(-n_shards // PARTS_PER_TASK), min(n_shards, get_salt_count(vectors))
        ),
        "blocks": -(-n_blocks // PARTS_PER_TASK),
    }
    n_tasks = min(group_counts["shards"] * group_counts["blocks"], MAX_TASKS)

    def replicate_and_group(parts: DataFrame, key: str, other_key: str) -> GroupedData:
        other_groups = explode(
            sequence(lit(0).cast("long"), lit(group_counts[other_key] - 1))
        )
        replicated = parts.withColumn(key, col("part") % group_counts[key]).withColumn(
            other_key, other_groups
        )
        return replicated.repartition(n_tasks, *group_counts).groupBy(*group_counts)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicate_and_group(shards, "shards", "blocks")
        .cogroup(replicate_and_group(query_blocks, "blocks", "shards"))
        .applyInArrow(search_cogroup, f"query_id long, vec_id long, score {dtype}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def is_finite_vector(name: str) -> Column:
    """Return whether all components are non-null and finite, or null for a null vector."""
    return forall(
        name, lambda x: coalesce(F.abs(x.cast("double")) < np.inf, lit(False))
    )


def _pack_vectors(
    df: DataFrame, dtype: str, components_per_part: int, build: Callable[..., Vectors]
) -> tuple[DataFrame, int]:
    """Hash-partition valid vectors; return one serialised row per part and the part count."""
    valid = df.filter(col("vec_id").isNotNull() & is_finite_vector("embedding")).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    count, max_dim = valid.agg(F.count("*"), F.max(size("embedding"))).first()
    n_parts = count * (max_dim or 1) // components_per_part + 1

    def pack(key: tuple, part: pa.Table) -> pa.Table:
        buffer = BytesIO()
        matrix = _to_matrix(part["embedding"].combine_chunks())
        np.savez(buffer, **vars(build(part["vec_id"].to_numpy(), matrix)))
        return pa.table({"part": [key[0].as_py()], "arrays": [buffer.getvalue()]})

    bucketed = valid.withColumn("part", pmod(xxhash64("vec_id"), lit(n_parts)))
    deduplicated = bucketed.repartition(min(n_parts, MAX_TASKS), "part").distinct()
    return (
        deduplicated.groupBy("part").applyInArrow(pack, "part long, arrays binary"),
        n_parts,
    )


def _unpack_vectors(parts: pa.Table, vectors_cls: type[Vectors]) -> Iterator[Vectors]:
    return (
        vectors_cls(**np.load(BytesIO(arrays.as_py()))) for arrays in parts["arrays"]
    )


def _select_top_k_hits(hits: list[Hits], k: int) -> Hits:
    """Return each query's top ``k`` hits by descending score, breaking ties by the smaller id."""
    query_rows, ids, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort((ids, -scores, query_rows))
    top_idx = order[_rank_within_groups(query_rows[order]) < k]
    return query_rows[top_idx], ids[top_idx], scores[top_idx]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = max(lengths.max(), 1)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix.flat[concat_ranges(np.arange(len(vectors)) * width, lengths)] = values
    return matrix


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position among the equal items of a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
