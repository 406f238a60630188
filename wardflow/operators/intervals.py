"""Point-in-time lookups on possibly overlapping intervals, without a quadratic join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    create_map,
    explode,
    length,
    lit,
    sequence,
    when,
)

from wardflow.operators.joins import broadcast_if_small, join_salted
from wardflow.operators.ordering import SlicedWindow, sum_before
from wardflow.scratch import checkpointed

MAX_DIRECT_JOIN_FANOUT = 32


def max_over_covering_intervals(
    points: DataFrame, intervals: DataFrame, max_fanout: int = MAX_DIRECT_JOIN_FANOUT
) -> DataFrame:
    """For each point, return the maximum ``value`` of the same-key intervals that contain it.

    ``points`` has the columns id, key and time and is read several times, so materialize it
    first. ``intervals`` has id, key, start (inclusive), end (exclusive, null if open) and value.
    Ids are unique integers. The result has id and value; unmatched points are omitted.

    Keys with at most ``max_fanout`` intervals use a direct range join, salted to handle skewed
    points. Keys with more intervals use a segment tree join.
    """
    counts_df = intervals.groupBy("key").count()
    dense_keys_df = checkpointed(
        counts_df.filter(col("count") > max_fanout).select("key")
    )
    if dense_keys_df.isEmpty():
        matches_df = _direct_range_join(points, intervals)
    else:
        dense_keys_df = broadcast_if_small(dense_keys_df)
        sparse_dfs = [
            df.join(dense_keys_df, "key", "left_anti") for df in (points, intervals)
        ]
        dense_dfs = [
            df.join(dense_keys_df, "key", "left_semi") for df in (points, intervals)
        ]
        matches_df = _direct_range_join(*sparse_dfs).unionByName(
            _segment_tree_join(*dense_dfs)
        )
    return matches_df.groupBy("id").agg(F.max("value").alias("value"))


def _direct_range_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    time = col("time")
    in_interval = (col("start") <= time) & (col("end").isNull() | (col("end") > time))
    joined_df = join_salted(points, intervals.drop("id"), ["key"], "id")
    return joined_df.filter(in_interval).select("id", "value")


def _segment_tree_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Run a segment tree lookup as an equi-join, using O(n log n) rows regardless of overlap.

    A point's slot is the number of interval endpoints at or before it, so an interval is a range
    of slots. The range is covered by aligned blocks of 1, 2, 4, ... slots, at most two of each
    size, and a point looks up the one block of each size that contains its slot.
    """
    slots_df = checkpointed(_assign_slots(points, intervals))
    slot = col("slot")
    # Both sides explode after the next shuffle, so AQE must not coalesce the small partitions.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_df = (
        slots_df.filter(col("role") != "point")
        .repartition(num_partitions, "id")
        .groupBy("key", "id", "value")
        .agg(
            F.max(when(col("role") == "begin", slot + 1)).alias("first"),
            F.max(when(col("role") == "end", slot + 1)).alias("beyond"),
        )
    )
    # Sibling blocks are covered by their parent, so each level needs only its unpaired blocks.
    first_block = _block_index(col("first") - 1) + 1
    last_block = _block_index(col("beyond")) - 1
    unpaired = array(
        when(first_block % 2 == 1, first_block), when(last_block % 2 == 0, last_block)
    )
    blocks_df = (
        ranges_df.withColumn("level", _explode_levels(col("beyond")))
        .filter(first_block <= last_block)
        .withColumn("block", explode(unpaired))
        .filter(col("block").isNotNull())
        .groupBy("key", "level", "block")
        .agg(F.max("value").alias("value"))
    )
    point_slots_df = slots_df.filter((col("role") == "point") & (slot > 0)).select(
        "id", "key", "slot"
    )
    slot_max_df = (
        point_slots_df.select("key", "slot")
        .distinct()
        .repartition(num_partitions, "slot")
        .withColumn("level", _explode_levels(slot))
        .withColumn("block", _block_index(slot))
        .join(blocks_df, ["key", "level", "block"])
        .groupBy("key", "slot")
        .agg(F.max("value").alias("value"))
    )
    return join_salted(point_slots_df, slot_max_df, ["key", "slot"], "id").select(
        "id", "value"
    )


def _assign_slots(points: DataFrame, intervals: DataFrame) -> DataFrame:
    endpoints = create_map(lit("begin"), col("start"), lit("end"), col("end"))
    timeline_df = checkpointed(
        intervals.select("id", "key", "value", explode(endpoints).alias("role", "time"))
        .unionByName(points.withColumn("role", lit("point")), allowMissingColumns=True)
        .withColumn("is_open", col("time").isNull())
    )
    # When times are equal, both "begin" and "end" sort before "point".
    window = SlicedWindow(timeline_df, ["key"], ["is_open", "time", "role", "id"])
    return window.scan(
        timeline_df, slot=sum_before((col("role") != "point").cast("long"))
    )


def _explode_levels(upper_bound: Column) -> Column:
    """Generate one row with the exponent of each power of two up to ``upper_bound``."""
    return explode(sequence(lit(0), length(F.bin(upper_bound)) - 1))


def _block_index(slot: Column) -> Column:
    return call_function("shiftright", slot, col("level"))
