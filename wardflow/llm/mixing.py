"""Interleave sources to target weights with Pfair scheduling, using only Spark built-ins.

Each source's documents are shuffled and split into blocks. For a source with share ``w``, block
``j`` has release slot ``floor(j / w)`` and deadline ``ceil((j + 1) / w)``, and each slot goes to
the released block with the earliest deadline (Baruah, Cohen, Plaxton and Varvel, "Proportionate
progress", 1996). After any number of slots, every source deviates from its share by less than one
block. Weights are integers, so the schedule repeats with a period equal to their sum. One period,
of any length, is computed (see ``pfair``) and joined to the blocks to assign their slots.

A null source is treated as a regular source. Rows with a null or duplicate ``doc_id`` each get
their own position. Document text is never read, output columns overwrite input columns of the
same name, and empty input produces empty output.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardflow.llm import pfair
from wardflow.llm.columns import column_named
from wardflow.operators.ordering import SlicedWindow, count_before
from wardflow.scratch import checkpointed

BLOCK_SIZE = 4

# Fallback lane for sources without an explicit weight.
_OTHERS_LANE = "others"


@dataclass(frozen=True)
class SourceWeights:
    """Weights for named sources, plus one shared by all ``others``. A weight of 0 excludes them.

    Weights are relative, so fractions such as 0.675 and 1/3 work as well as integers.
    """

    named: Mapping[str | None, float]
    others: float = 0

    def by_lane(self) -> list[int]:
        """Return the weights as integers in lowest terms, with the ``others`` weight last."""
        ratios = [
            Fraction(w).limit_denominator() for w in (*self.named.values(), self.others)
        ]
        common_denominator = math.lcm(*(ratio.denominator for ratio in ratios))
        weights = [int(ratio * common_denominator) for ratio in ratios]
        divisor = math.gcd(*weights)
        if min(weights) < 0 or not 0 < sum(weights) < 2**63 * divisor:
            raise ValueError(
                "weights must not be negative, and add up to a positive 64-bit number"
            )
        return [weight // divisor for weight in weights]


def tempered_table(
    docs: DataFrame, temperature: float = 2.0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute a ``weight`` per ``source``, downsampling only sources larger than the mean.

    A source ``r`` times the mean size gets ``r ** (1 / temperature)`` times the weight of a
    mean-sized source. Weights are target block counts, so one period covers all of a source
    that is not downsampled.
    """
    sizes = docs.groupBy("source").agg(ceil(count("*") / block_size).alias("blocks"))
    blocks = col("blocks")
    mean_blocks = sizes.agg(avg("blocks")).scalar()
    # Scale the count directly: dividing by the mean and multiplying back can round off a block.
    scaled_blocks = blocks * (mean_blocks / blocks) ** (1 - 1 / temperature)
    target_blocks = floor(least(blocks, scaled_blocks))
    return sizes.select("source", greatest(target_blocks, lit(1)).alias("weight"))


def tempered_weights(
    docs: DataFrame, temperature: float = 2.0, block_size: int = BLOCK_SIZE
) -> SourceWeights:
    """Collect ``tempered_table`` to the driver so the weights can be inspected or adjusted."""
    rows = tempered_table(docs, temperature, block_size).collect()
    named = dict(sorted(rows, key=lambda row: (row.source is None, row.source)))
    return SourceWeights(named, others=0 if named else 1)


def schedule_documents(
    docs: DataFrame,
    weights: SourceWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add each document's position in the mix, shuffling the full rows of ``docs`` once.

    If ``weights`` is a DataFrame, it must have one row per ``source`` with an integer ``weight``.
    It is never collected, and sources missing from it are excluded.

    Adds the source's normalised ``weight``, the document's ``block`` within its source, that
    block's ``release``, ``deadline`` and ``slot``, and the document's ``position``, which has
    gaps after partial blocks. The mix ends at the first slot whose source is exhausted, and
    ``in_mix`` is false from there on. Excluded sources have no slots and are not in the mix.
    """
    sort_hash = xxhash64(lit(seed), "doc_id").alias("draw")
    keyed = docs.select(_row_struct(docs), _lane_key("source"), sort_hash)
    if isinstance(weights, SourceWeights):
        lanes = _build_lanes_from_weights(docs.sparkSession, weights)
        keyed = _assign_fallback_lane(keyed, lanes)
    else:
        lanes = _build_lanes_from_table(weights)
    ranked, ranges = _rank_in_lanes(keyed)
    block = col("block")
    share = col("share")
    size = lit(block_size)

    lane_sizes = ranges.groupBy("lane").agg(
        ceil(F.sum("count") / block_size).alias("block")
    )
    lanes = lanes.filter(share > 0)
    first_missing_blocks = lanes.join(lane_sizes, "lane", "left").fillna({"block": 0})
    slots, period = _schedule_period(first_missing_blocks)

    def with_slots(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn("served", expr("block % share * peers + seat"))
        slot = pfair.integer_divide(block, share) * period + col("slot")
        # Force a sort-merge join: Spark cannot estimate the slot count and might broadcast them.
        return turns.join(slots.hint("merge"), ["share", "served"], "left").withColumn(
            "slot", slot
        )

    # Group slots by the ranges used for ranking to avoid shuffling the documents again.
    first_block = pfair.integer_divide(col("start"), size)
    last_block = pfair.integer_divide(col("start") + col("count") - 1, size)
    weighted = ranges.join(lanes, "lane", "left").repartition(
        _get_shuffle_partitions(docs), "lane", "range"
    )
    range_slots = (
        with_slots(
            weighted.withColumn("block", explode(sequence(first_block, last_block)))
        )
        .groupBy("lane", "range")
        .agg(
            first("start").alias("start"),
            first("share").alias("share"),
            sort_array(collect_list("slot")).alias("slots"),
        )
    )
    scheduled = (
        ranked.join(range_slots.hint("merge"), ["lane", "range"])
        .withColumn("rank", col("start") + col("within"))
        .withColumn("block", pfair.integer_divide(col("rank"), size))
        .withColumn("slot", get("slots", (block - first_block).cast("int")))
    )
    end_slot = with_slots(first_missing_blocks).agg(F.min("slot")).scalar()
    new_columns = {
        "weight": zeroifnull(share / period),
        "block": block,
        "release": pfair.release(block, share, period),
        "deadline": pfair.deadline(block, share, period),
        "slot": col("slot"),
        "position": col("slot") * block_size + col("rank") % block_size,
        "in_mix": coalesce(col("slot") < end_slot, lit(False)),
    }
    return scheduled.select(
        *[col("whole")[name].alias(name) for name in docs.drop(*new_columns).columns],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def mix_documents(
    docs: DataFrame,
    weights: SourceWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the documents in the mix in schedule order, with all columns unchanged."""
    scheduled = schedule_documents(
        docs.select("doc_id", "source", _row_struct(docs)), weights, block_size, seed
    )
    return scheduled.filter("in_mix").orderBy("position").select("whole.*")


def _row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return struct(*map(column_named, docs.columns)).alias("whole")


def _lane_key(source: str) -> Column:
    """Build a non-null join key for the source that cannot collide with the fallback lane."""
    prefixed = concat(lit("="), col(source).cast("string"))
    return coalesce(prefixed, lit("null")).alias("lane")


def _build_lanes_from_weights(spark: SparkSession, weights: SourceWeights) -> DataFrame:
    """Return each ``lane``, its ``share`` and its index (``seat``) among equal-share ``peers``."""
    *shares, others_share = weights.by_lane()
    records = [
        {"source": name, "share": share} for name, share in zip(weights.named, shares)
    ]
    records.append({"lane": _OTHERS_LANE, "share": others_share})
    peer_counts = Counter(record["share"] for record in records)
    next_index = Counter()
    for record in records:
        record |= {
            "seat": next_index[record["share"]],
            "peers": peer_counts[record["share"]],
        }
        next_index[record["share"]] += 1
    schema = "array<struct<source: string, lane: string, share: long, seat: long, peers: long>>"
    lanes = spark.range(1, numPartitions=1).select(
        inline(pfair.nested_literal(records, schema))
    )
    return lanes.withColumn("lane", coalesce("lane", _lane_key("source"))).drop(
        "source"
    )


def _build_lanes_from_table(weights: DataFrame) -> DataFrame:
    """Validate a weights DataFrame and build its lanes, assigning ``seat`` by source name."""
    weight = col("weight")
    share = when((weight >= 0) & (weight == floor(weight)), weight.cast("long"))
    is_valid = (count("*") == 1) & F.max(share).isNotNull()
    error = raise_error("weights must be whole, not negative, and one for each source")
    validated_share = when(is_valid, F.max(share)).otherwise(error)
    lanes = checkpointed(
        weights.groupBy(_lane_key("source")).agg(validated_share.alias("share"))
    )
    indexed = SlicedWindow(lanes, ["share"], ["lane"]).scan(lanes, seat=count_before())
    peer_counts = broadcast(lanes.groupBy("share").agg(count("*").alias("peers")))
    return checkpointed(
        indexed.join(peer_counts, "share").select("lane", "share", "seat", "peers")
    )


def _assign_fallback_lane(df: DataFrame, lanes: DataFrame) -> DataFrame:
    """Assign rows with no match in ``lanes`` to the fallback lane."""
    known_lanes = broadcast(lanes.select(col("lane").alias("named")))
    joined = df.join(known_lanes, col("lane") == col("named"), "left")
    return joined.withColumn("lane", coalesce("named", lit(_OTHERS_LANE))).drop("named")


def _rank_in_lanes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows ranked ``within`` hash ranges, and each range's ``start`` and ``count``.

    Each lane is split into ranges so that a large source is distributed across all tasks.
    """
    range_bits = (8 * _get_shuffle_partitions(df)).bit_length()
    df = df.withColumn("range", shiftright("draw", 64 - range_bits))
    counts = df.groupBy("lane", "range").count()
    running_total = F.sum("count").over(Window.partitionBy("lane").orderBy("range"))
    ranges = checkpointed(counts.withColumn("start", running_total - col("count")))
    row_number = F.row_number().over(
        Window.partitionBy("lane", "range").orderBy("draw")
    )
    return df.withColumn("within", row_number - 1), ranges


def _schedule_period(first_missing_blocks: DataFrame) -> tuple[DataFrame, Column]:
    """Return one period's slots and its length, skipping slots after all lanes are exhausted."""
    by_share = (
        first_missing_blocks.groupBy("share").agg(count("*"), F.max("block")).collect()
    )
    queues = {share: num_lanes for share, num_lanes, _ in by_share}
    period = sum(share * num_lanes for share, num_lanes in queues.items())
    deadlines = (
        math.ceil(Fraction((block + 1) * period, share)) for share, _, block in by_share
    )
    slots = pfair.assign_slots(
        first_missing_blocks.sparkSession,
        queues,
        min(period, max(deadlines, default=0)),
    )
    return checkpointed(slots), lit(period)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
