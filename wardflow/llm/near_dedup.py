"""Near-duplicate detection with bottom-k MinHash (one hash function, k smallest values per set).

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. An inverted index of sketch values finds overlapping sketches. Near duplicates share most values
   and so co-occur in the posting list of their rarest shared value. Each document's most frequent
   values can therefore be omitted (prefix filtering), which limits skew from boilerplate without
   losing any edge.
3. Posting lists with the same most typical document form a cell, which is compared in one task.
   The union sketch estimates each pair's similarity, and the full sets verify the candidates.
   A task emits only the edges that merge two groups, never all matching pairs.
4. A cell too large for one task is split into blocks, with a few bridge documents replicated to
   every block to keep a duplicate cluster connected. Documents left outside the cell's largest
   group are then compared with the whole cell, block by block, unless they provably have too many
   unique shingles to match. Candidates are never capped, yet duplicate clusters and templated
   pages take linear time.

Null or blank texts match nothing. Rows with the same ``doc_id`` are treated as one document and
kept or dropped together. Rows with a null id are not compared and are always kept. Other columns
are ignored, and empty input produces empty output.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.batches import BatchTransform, add_columns, ddl_to_arrow_schema
from wardflow.llm.bloom import bloom_prefilter, bloom_anti_join
from wardflow.llm.sketches import SimilarityConfig
from wardflow.operators.components import connected_components
from wardflow.operators.joins import join_salted, get_salt_count, with_group_totals
from wardflow.scratch import checkpointed, staging

BLOCK_SHINGLES = 2**17
BRIDGES_PER_CELL = 8

Stage = Callable[[DataFrame], DataFrame]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. ``block_shingles`` controls task size and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    with staging(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs, similarity))
        eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        exact_edges = stage(_link_identical_sets(eligible))
        distinct = bloom_anti_join(
            eligible, exact_edges.select(col("node").alias("doc_id"))
        )
        cells = stage(
            _build_candidate_cells(distinct, similarity, block_shingles, stage)
        )
        texts = stage(bloom_prefilter(docs, cells))

        edges = stage(
            exact_edges.unionByName(
                _link(_assign_initial_blocks(cells), texts, similarity)
            )
        )
        components = connected_components(edges)
        unresolved = stage(
            _find_unresolved_candidates(cells, components, texts, similarity)
        )
        if not unresolved.isEmpty():
            new_edges = _link(
                _assign_remaining_blocks(unresolved, block_shingles), texts, similarity
            )
            known_edges = components.select("node", col("component").alias("neighbour"))
            components = connected_components(known_edges.unionByName(new_edges))

        component = coalesce("component", "doc_id")
        return checkpointed(
            sketches.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group of near duplicates, with all columns unchanged."""
    duplicates = find_near_duplicates(docs, similarity).filter(~col("kept"))
    return bloom_anti_join(docs, duplicates.select("doc_id"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    min_agreement = similarity.least_agreement()

    def make_transform() -> BatchTransform:
        def sketch_batch(texts: pa.Array) -> tuple:
            shingle_sets = similarity.shingle_sets(texts)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            return (
                sizes,
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                [
                    shingles[: similarity.sketch_size].view(np.int64)
                    for shingles in shingle_sets
                ],
                similarity.least_overlap(sizes, min_agreement),
            )

        return sketch_batch

    schema = "n_shingles long, digest binary, sketch array<long>, least_overlap long"
    return add_columns(docs, col("text"), schema, make_transform, drop=["text"])


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    digests = sketches.select(col("doc_id").alias("node"), "digest")
    edges = with_group_totals(
        digests, ["digest"], "node", neighbour=(F.min("node"), F.min)
    )
    return edges.filter(col("node") != col("neighbour")).select("node", "neighbour")


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Build (``value``, ``doc_id``) postings, omitting each document's most frequent values.

    Values that occur only once are also omitted. A document's ``typical`` score grows with the
    posting list lengths of all its values.
    """
    postings = sketches.select("doc_id", explode("sketch").alias("value"))
    counts = stage(postings.groupBy("value").count().filter(col("count") > 1))
    hot_values = counts.filter(col("count") > get_salt_count(counts)).orderBy(
        desc("count"), "value"
    )
    hot_keys = [
        row[0]
        for row in hot_values.select(xxhash64("value")).take(get_salt_count(counts))
    ]
    prefix = F.slice(
        "by_rarity.value", 1, (F.size("by_rarity") - col("least_overlap") + 1)
    )
    score = col("company") / least("n_shingles", lit(similarity.sketch_size))
    return (
        join_salted(postings, counts, ["value"], "doc_id", frequent=hot_keys)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("count", "value"))).alias("by_rarity"),
            F.sum("count").alias("company"),
        )
        .join(sketches.select("doc_id", "n_shingles", "least_overlap"), "doc_id")
        .filter(F.size("by_rarity") >= col("least_overlap"))
        .select(
            "doc_id",
            "n_shingles",
            score.alias("typical"),
            explode(prefix).alias("value"),
        )
    )


def _build_candidate_cells(
    sketches: DataFrame, similarity: SimilarityConfig, block_shingles: int, stage: Stage
) -> DataFrame:
    """Return each ``cell``'s documents with ``weight``, plus ``members`` and ``blocks`` counts."""
    postings = stage(_build_inverted_index(sketches, similarity, stage))
    most_typical = F.max(struct("typical", "doc_id"))["doc_id"]
    value_cells = postings.groupBy("value").agg(
        most_typical.alias("cell"), count("*").alias("length")
    )
    members = stage(
        join_salted(
            postings, value_cells.filter(col("length") > 1), ["value"], "doc_id"
        )
        .groupBy("cell", "doc_id")
        .agg((F.max("n_shingles") + similarity.sketch_size).alias("weight"))
    )
    with_totals = with_group_totals(
        members,
        ["cell"],
        "doc_id",
        members=(count("*"), F.sum),
        load=(F.sum("weight"), F.sum),
    )
    num_blocks = _block_count(
        col("load"), col("members") / BRIDGES_PER_CELL, block_shingles
    )
    return with_totals.withColumn("blocks", num_blocks).drop("load")


def _block_count(load: Column, max_blocks: Column, block_shingles: int) -> Column:
    return ceil(least(load / block_shingles, max_blocks))


def _assign_initial_blocks(cells: DataFrame) -> DataFrame:
    """Hash each document to one block of its cell, and replicate bridge documents to all blocks.

    The bridges are the cell's most typical document and a small sample of the others.
    """
    doc_hash = xxhash64("cell", "doc_id")
    is_sampled = pmod(xxhash64(doc_hash), col("members")) < BRIDGES_PER_CELL
    is_bridge = is_sampled | (col("doc_id") == col("cell"))
    own_block = array(pmod(doc_hash, col("blocks")))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    return cells.select(
        "cell",
        explode(when(is_bridge, all_blocks).otherwise(own_block)).alias("block"),
        "doc_id",
        col("doc_id").alias("group"),
    )


def _find_unresolved_candidates(
    cells: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the documents in multi-block cells that could have a match, with their ``group``.

    Shingles unique to one of these documents bound the similarity of every pair that includes it.
    """

    def shingle_batch(texts: pa.Array) -> list:
        return [
            [shingles.view(np.int64) for shingles in similarity.shingle_sets(texts)]
        ]

    members = cells.filter(col("blocks") > 1)
    texts = texts.join(members, "doc_id", "left_semi")
    shingle_sets = add_columns(
        texts, col("text"), "shingles array<long>", lambda: shingle_batch, ["text"]
    )
    unique_counts = (
        shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    with_counts = checkpointed(
        members.join(unique_counts, "doc_id", "left").fillna(0, "own")
    )
    numerator, denominator = similarity.ratio()
    size = col("weight") - similarity.sketch_size
    return (
        with_group_totals(
            with_counts, ["cell"], "doc_id", least_own=(F.min("own"), F.min)
        )
        .filter(
            denominator * (size - col("own")) >= numerator * (size + col("least_own"))
        )
        .join(
            components.select(col("node").alias("doc_id"), "component"),
            "doc_id",
            "left",
        )
        .select(
            "cell", "doc_id", "weight", coalesce("component", "doc_id").alias("group")
        )
    )


def _assign_remaining_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign blocks that pair each document outside its cell's largest group with all the others.

    Partitions outside the largest group (``outer``) are numbered first, followed by those inside
    it (``inner``). Each block is a pair of partitions, at least one of which is outer.
    """
    largest = F.max(struct("load", "count", "group"))
    outer_totals = (F.sum("load") - largest["load"], F.sum("count") - largest["count"])
    layouts = (
        members.groupBy("cell", "group")
        .agg(F.sum("weight").alias("load"), count("*").alias("count"))
        .groupBy("cell")
        .agg(
            largest["group"].alias("largest"),
            _block_count(largest["load"], largest["count"], block_shingles).alias(
                "inner"
            ),
            _block_count(*outer_totals, block_shingles).alias("outer"),
        )
        .filter(col("outer") > 0)
    )
    inner = col("inner")
    outer = col("outer")
    doc_hash = xxhash64("doc_id")
    is_outer = col("group") != col("largest")
    partition = when(is_outer, pmod(doc_hash, outer)).otherwise(
        outer + pmod(doc_hash, inner)
    )
    partners = sequence(lit(0), when(is_outer, outer + inner).otherwise(outer) - 1)
    block = least(partition, "partner") * (outer + inner) + greatest(
        partition, "partner"
    )
    return (
        join_salted(members, layouts, ["cell"], "doc_id")
        .withColumn("partner", explode(partners))
        .filter(col("partner") != partition)
        .select("cell", block.alias("block"), "doc_id", "group")
    )


def _link(
    blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each group to the smallest group id it merges with in each block."""
    ddl = "node long, neighbour long"
    schema = ddl_to_arrow_schema(ddl)
    min_agreement = similarity.least_agreement()

    def compare_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.concat_batches(batches)
        old_groups = block["group"].to_numpy()
        new_groups = similarity.merge_groups(block["text"], old_groups, min_agreement)
        changed = old_groups != new_groups
        yield pa.record_batch([old_groups[changed], new_groups[changed]], schema=schema)

    return (
        blocks.join(texts, "doc_id")
        .groupBy("cell", "block")
        .applyInArrow(compare_block, ddl)
    )
