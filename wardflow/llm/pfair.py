"""Parallel earliest-deadline-first scheduling of weighted lanes.

Each lane has an integer ``share`` of the slots in a period. Lanes with equal shares have the same
deadlines and are served round-robin, so they form one queue. A period of ``p`` slots has fewer
than ``sqrt(2 p)`` queues. Deadline ties go to the larger share.

Slots are partitioned into ranges. The number of times each queue was served before a range can be
derived from release times and deadlines alone, so ranges are scheduled independently and the
result is identical to a sequential pass. The cost is O(slots * queues).
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    col,
    collect_list,
    concat_ws,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Slots scheduled per fold. Controls the unit of work and does not affect the schedule.
RANGE_SLOTS = 2**9


def assign_slots(
    spark: SparkSession, queues: Mapping[int, int], horizon: int
) -> DataFrame:
    """Return each ``slot`` before ``horizon`` with its queue's ``share`` and ``served`` count.

    ``queues`` maps each share to its number of lanes.
    """
    period = lit(sum(share * num_lanes for share, num_lanes in queues.items()))
    length = max(RANGE_SLOTS, len(queues))
    num_partitions = min(
        horizon // length + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ranges = spark.range(0, horizon, length, num_partitions).toDF("start")

    def build_candidate(queue: Column, served: Column) -> Column:
        share = queue["share"]
        turn = integer_divide(served, queue["lanes"])
        return struct(
            deadline(turn, share, period).alias("deadline"),
            (-share).alias("tie"),
            release(turn, share, period).alias("release"),
            share.alias("share"),
            queue["lanes"].alias("lanes"),
            served.alias("served"),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def serve_queue(queue: Column) -> Column:
            def advance(candidate: Column) -> Column:
                is_served = candidate["share"] == queue["share"]
                return when(
                    is_served, build_candidate(candidate, candidate["served"] + 1)
                ).otherwise(candidate)

            candidates = transform(state["offers"], advance).alias("offers")
            # The accumulator is copied at every step, and a string is far cheaper than an array.
            entry = concat_ws(":", queue["share"], queue["served"])
            return struct(
                candidates, concat_ws(" ", state["order"], entry).alias("order")
            )

        # Bind the earliest-deadline queue via a one-element array so it is evaluated only once.
        next_queue = array_min(
            F.filter(state["offers"], lambda x: x["release"] <= slot)
        )
        return transform(array(next_queue), serve_queue)[0]

    start, turns = col("start"), col("turns")
    candidates = transform(
        turns, lambda x: build_candidate(x, _count_served_slots(x, turns))
    )
    initial_state = struct(
        candidates.alias("offers"), lit(None).cast("string").alias("order")
    )
    slots = sequence(start, least(start + length, lit(horizon)) - 1)
    order = aggregate(slots, initial_state, schedule_slot)["order"]
    share, served = (split("entry", ":")[i].cast("long") for i in range(2))
    return (
        _find_pending_turns(ranges, length, queues, period)
        # Rows are small but expensive to process, so stop Spark from coalescing the partitions.
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select("start", posexplode(split(order, " ")).alias("offset", "entry"))
        .select(
            share.alias("share"), served.alias("served"), expr("start + offset AS slot")
        )
    )


def release(turn: Column, share: Column, period: Column) -> Column:
    return _multiply_divide(turn, period, share)


def deadline(turn: Column, share: Column, period: Column) -> Column:
    return _multiply_divide(turn + 1, period, share, round_up=True)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def nested_literal(value: object, kind: str) -> Column:
    """Encode a nested value as a single JSON literal to keep the query plan small."""
    return from_json(lit(json.dumps(value)), kind)


def _find_pending_turns(
    ranges: DataFrame, length: int, queues: Mapping[int, int], period: Column
) -> DataFrame:
    """Find the first ``turn`` that is not yet due for each range ``start`` and queue.

    The backlog at a slot is the number of blocks released before it but not yet scheduled. A
    turn's ``least_backlog`` is the minimum since its release, or null if released at ``start``.
    """
    records = [
        {"share": share, "lanes": num_lanes} for share, num_lanes in queues.items()
    ]
    all_queues = nested_literal(records, "array<struct<share: long, lanes: long>>")
    start = col("start")
    share = col("share")
    turn_index = col("number")

    def compute_backlog(slot: Column) -> Column:
        def add_released(acc: Column, queue: Column) -> Column:
            return acc + queue["lanes"] * _multiply_divide(
                slot, queue["share"], period, round_up=True
            )

        return aggregate(all_queues, -slot, add_released)

    lookback_slots = sequence(start, greatest(start - length + 1, lit(0)))
    wait_time = least(start - col("release"), lit(length)).cast("int")
    since_release = Window.partitionBy("share", "number").orderBy("start")
    min_backlog = F.min(array_min(F.slice("backlogs", 1, wait_time))).over(
        since_release
    )
    priority = struct(
        deadline(turn_index, share, period).alias("deadline"), (-share).alias("tie")
    )
    fields = "release", "least_backlog", "urgency", "share", "lanes", "number"
    return (
        ranges.withColumn("backlogs", transform(lookback_slots, compute_backlog))
        .select("start", "backlogs", inline(all_queues))
        .withColumn("number", _multiply_divide(start, share, period))
        .withColumn("release", release(turn_index, share, period))
        .withColumns({"least_backlog": min_backlog, "urgency": priority})
        .select("start", struct(*fields).alias("turn"))
    )


def _count_served_slots(turn: Column, turns: Column) -> Column:
    """Count a queue's past slots from its pending ``turn`` and all ``turns`` sorted by release.

    The lowest-priority blocks run only when no others are waiting, so the number that have run
    is the most by which their released count ever exceeded the backlog. Computing this with and
    without the given turn isolates its contribution.
    """

    def count_completed(predicate: Callable[[Column], Column]) -> Column:
        def merge(acc: Column, x: Column) -> Column:
            released = acc[0] + when(predicate(x["urgency"]), x["lanes"]).otherwise(0)
            return array(released, greatest(acc[1], released - x["least_backlog"]))

        return aggregate(turns, lit([0, 0]).cast("array<long>"), merge)[1]

    served_in_turn = count_completed(lambda x: x >= turn["urgency"]) - count_completed(
        lambda x: x > turn["urgency"]
    )
    return turn["number"] * turn["lanes"] + served_in_turn


def _multiply_divide(
    value: Column, multiplier: Column, over: Column, round_up: bool = False
) -> Column:
    """Compute ``value * multiplier / over`` as an integer, exact even beyond 64-bit products."""

    def compute_as(kind: str) -> Column:
        product = value.cast(kind) * multiplier
        return integer_divide(product + (over - 1) if round_up else product, over)

    fits_in_long = value.cast("double") * multiplier + over < 2.0**62
    return when(fits_in_long, compute_as("long")).otherwise(
        compute_as("decimal(19, 0)")
    )
