"""Graph analytics on the ward transfer network: PageRank and expected hours of care."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, greatest, lit, when

from wardflow.analytics.journeys import is_transfer
from wardflow.functions.measures import SECONDS_PER_HOUR, has_ward, stay_seconds
from wardflow.operators.fixed_point import solve_fixed_point
from wardflow.operators.ordering import lead_struct
from wardflow.plans.events import has_positive_duration, build_patient_timelines
from wardflow.schemas import WARD_KEY
from wardflow.scratch import checkpointed

DAMPING = 0.85


def rank_wards(events: DataFrame) -> DataFrame:
    """Compute each ward's PageRank in the transfer network, normalised to sum to 1.

    Both the teleport probability and the rank of dangling nodes are distributed uniformly, so they
    only scale the solution. It is enough to solve with a constant of 1 and then normalise.
    """
    flows = _aggregate_ward_flows(events)
    transfers = flows.filter(col("next_ward").isNotNull())
    transition_prob = col("stays") / F.sum("stays").over(Window.partitionBy("ward"))
    wards = _aggregate_ward_totals(flows)
    scores = solve_fixed_point(
        wards.select("node", lit(1.0).alias("constant")),
        transfers.select("next_ward", "ward", DAMPING * transition_prob).toDF(
            "node", "source", "weight"
        ),
    )
    inbound_counts = transfers.groupBy(col("next_ward").alias("node")).agg(
        F.sum("stays").alias("transfers_in")
    )
    total_score = scores.agg(F.sum("value")).scalar()
    return (
        wards.join(scores, "node")
        .join(inbound_counts, "node", "left")
        .select(
            *WARD_KEY,
            coalesce("transfers_in", lit(0)).alias("transfers_in"),
            "transfers_out",
            (col("value") / total_score).alias("flow_rank"),
        )
    )


def compute_expected_care_hours(events: DataFrame) -> DataFrame:
    """Compute the expected hours from entering each ward to final discharge, including transfers.

    This is the ward's own mean length of stay plus each destination ward's expected hours,
    weighted by the probability of a transfer there.
    """
    flows = _aggregate_ward_flows(events)
    transition_prob = col("stays") / F.sum("stays").over(Window.partitionBy("ward"))
    edges = flows.select("ward", "next_ward", transition_prob).toDF(
        "node", "source", "weight"
    )
    wards = _aggregate_ward_totals(flows)
    expected_hours = solve_fixed_point(
        wards.select("node", col("mean_hours").alias("constant")),
        edges.filter(col("source").isNotNull()),
    )
    return wards.join(expected_hours, "node").select(
        *WARD_KEY,
        "stay_count",
        (col("transfers_out") / col("stay_count")).alias("transfer_share"),
        "mean_hours",
        greatest("value", "mean_hours").alias("expected_hours"),
    )


def _aggregate_ward_flows(events: DataFrame) -> DataFrame:
    """Aggregate stay counts and seconds by ward and ``next_ward`` (null unless transferred)."""
    is_transferred = is_transfer(col("discharge_time"), col("next_stay.admission_time"))
    timelines, stays = build_patient_timelines(events, *WARD_KEY)
    valid_stays = stays.filter(has_positive_duration() & has_ward())
    return checkpointed(
        timelines.scan(
            valid_stays, next_stay=lead_struct("admission_time", _ward_name())
        )
        .groupBy(
            *WARD_KEY, when(is_transferred, col("next_stay.ward")).alias("next_ward")
        )
        .agg(
            _ward_name(),
            count("*").alias("stays"),
            F.sum(stay_seconds()).alias("seconds"),
        )
    )


def _aggregate_ward_totals(flows: DataFrame) -> DataFrame:
    transfer_count = when(col("next_ward").isNotNull(), col("stays")).otherwise(0)
    return flows.groupBy(*WARD_KEY, col("ward").alias("node")).agg(
        F.sum("stays").alias("stay_count"),
        F.sum(transfer_count).alias("transfers_out"),
        (F.sum("seconds") / F.sum("stays") / SECONDS_PER_HOUR).alias("mean_hours"),
    )


def _ward_name() -> Column:
    return concat_ws("/", *WARD_KEY).alias("ward")
