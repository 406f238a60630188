"""A distributed word-level suffix tree, built and traversed as independent subtrees.

Suffixes are partitioned by variable-length prefixes: a prefix is extended until its suffixes fit
in a task's memory, and the subtrees are then packed into evenly sized groups (Mansour, Allam,
Skiadopoulos and Kalnis, "ERA", 2011). Sorting a group puts its leaves in tree order. The longest
common prefix of adjacent leaves gives the depth of their lowest common ancestor, so a single pass
with a stack visits the internal nodes in post-order.

A suffix is a row of ``doc_id``, ``start`` and ``label``: its words, each followed by one space.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from wardflow.llm.batches import (
    Batches,
    ddl_to_arrow_schema,
    split_batches,
    to_record_batches,
    iter_tuples,
)

SUBTREES_PER_GROUP = 8

# A hot prefix must cover more than 1 / MAX_HOT_PREFIXES of all bytes, which bounds the number of
# hot prefixes. In a very large corpus the subtrees grow instead, and Spark's sort spills to disk.
MAX_HOT_PREFIXES = 2**18

_RESULT_SCHEMA = "doc_id long, start int, length int"

SuffixPosition = tuple[int, int]


def find_repeated_suffixes(
    suffixes: DataFrame, min_depth: int, group_bytes: int
) -> DataFrame:
    """Find suffixes that share a prefix of at least ``min_depth`` words with an earlier suffix.

    Returns ``doc_id``, ``start`` and the shared ``length``. ``suffixes`` is scanned several times.
    """
    total_bytes = suffixes.agg(F.sum(octet_length("label"))).first()[0] or 0
    subtree_bytes = max(
        group_bytes // SUBTREES_PER_GROUP, total_bytes // MAX_HOT_PREFIXES
    )
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def walk_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            walk_deep_nodes(iter_tuples(split_batches(batches, "label")), min_depth),
            schema,
        )

    return (
        with_prefixes(suffixes, min_depth, subtree_bytes)
        .repartition(total_bytes // group_bytes + 1, "prefix")
        .select("doc_id", "start", col("label").cast("binary"))
        .sortWithinPartitions("label")
        .mapInArrow(walk_partition, _RESULT_SCHEMA)
    )


def with_prefixes(suffixes: DataFrame, max_words: int, subtree_bytes: int) -> DataFrame:
    """Add a ``prefix`` partition key that hashes the leading words of each suffix.

    The prefix length starts at one word and doubles until the subtree fits in ``subtree_bytes``.
    It is capped at ``max_words``, so every node at least that deep lies in a single subtree.
    """
    n_words, pending = 1, suffixes
    suffixes = suffixes.withColumn("prefix", _prefix_hash(n_words))
    while n_words < max_words:
        pending = pending.withColumn("prefix", _prefix_hash(n_words))
        sizes = pending.groupBy("prefix").agg(
            F.sum(octet_length("label")).alias("size")
        )
        hot_prefixes = sizes.filter(col("size") > subtree_bytes).collect()
        if not hot_prefixes:
            break
        is_hot = expr(
            f"prefix IN ({', '.join(str(row.prefix) for row in hot_prefixes)})"
        )
        n_words = min(2 * n_words, max_words)
        pending = pending.filter(is_hot)
        extended_prefix = when(is_hot, _prefix_hash(n_words)).otherwise(col("prefix"))
        suffixes = suffixes.withColumn("prefix", extended_prefix)
    return suffixes


def walk_deep_nodes(
    leaves: Iterable[tuple[int, int, bytes]], min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield all but the earliest occurrence of each repeat of at least ``min_depth`` words.

    ``leaves`` must be sorted by label. Each node keeps its earliest descendant leaf. For the
    earliest leaves of its other children, the longest earlier match ends at this node, so each
    leaf is emitted at most once, with that node's depth. Only the open nodes on the path to the
    current leaf are held in memory.
    """
    stack: list[tuple[int, SuffixPosition]] = []
    for earliest, lca_depth in _with_lca_depths(leaves):
        while stack and stack[-1][0] >= lca_depth:
            depth, node_earliest = stack.pop()
            if node_earliest != earliest:
                yield *max(node_earliest, earliest), depth
            earliest = min(node_earliest, earliest)
        if lca_depth >= min_depth:
            stack.append((lca_depth, earliest))


def _with_lca_depths(
    leaves: Iterable[tuple[int, int, bytes]],
) -> Iterator[tuple[SuffixPosition, int]]:
    """Yield each leaf's position and the depth of its lowest common ancestor with the next leaf."""
    position, label = None, b""
    for doc_id, start, next_label in leaves:
        if position:
            yield position, _count_common_prefix_words(label, next_label)
        position, label = (doc_id, start), next_label
    if position:
        yield position, 0


def _count_common_prefix_words(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return first.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


def _prefix_hash(n_words: int) -> Column:
    return xxhash64(substring_index("label", " ", n_words))
