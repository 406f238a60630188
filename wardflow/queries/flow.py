"""Queries on the flow of patients through wards and beds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import (
    arrivals,
    beds,
    census,
    discharges,
    journeys,
    stay_lengths,
    ward_network,
)
from wardflow.queries.dataset import AS_OF, events
from wardflow.scratch import new_scratch_path
from wardflow.sources.table_folder import publish_table


def stay_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table with one row per stay, applying corrections and deduplicating retries."""
    stays = journeys.build_stay_table(events(spark, data_dir))
    return publish_table(stays, new_scratch_path(spark, "stays"), "fact_stays")


def readmission_rate_30d(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the 30-day readmission rate per ward."""
    return journeys.compute_readmission_rates(events(spark, data_dir), now)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping and back-to-back stays into care episodes."""
    return journeys.care_episodes(events(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping stays for the same patient, e.g. from missed discharges or shared IDs."""
    return journeys.overlapping_stays(events(spark, data_dir))


def department_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers between departments, with their shares and waiting times."""
    return journeys.build_transfer_matrix(events(spark, data_dir))


def department_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pathways of two consecutive transfers and flag round trips."""
    return journeys.find_transfer_pathways(events(spark, data_dir))


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of length of stay per department and month."""
    return stay_lengths.compute_monthly_percentiles(events(spark, data_dir))


def hospital_stay_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark length of stay across hospitals, adjusted for case mix (department and age)."""
    return stay_lengths.benchmark_hospitals(events(spark, data_dir))


def discharge_curve(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each department's hourly time-to-discharge survival curve, censoring open stays."""
    return discharges.estimate_survival_curve(events(spark, data_dir), now)


def discharge_outlook(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return planned and forecast discharges per ward for the next 24 hours."""
    return discharges.forecast_discharges(events(spark, data_dir), now)


def discharge_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much each ward revises its estimated discharge times."""
    return discharges.compute_discharge_estimate_accuracy(events(spark, data_dir))


def hourly_ward_census(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count the patients in each ward at the start of every hour."""
    return census.compute_hourly_census(events(spark, data_dir), now)


def daily_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily admissions, discharges and midnight census per hospital."""
    return census.compute_daily_census(events(spark, data_dir))


def peak_ward_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's peak census and when it occurred."""
    return census.compute_peak_census(events(spark, data_dir))


def ward_bed_demand(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each ward's 95th percentile of hourly bed demand over the last four weeks."""
    return census.estimate_bed_demand(events(spark, data_dir), now)


def bed_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly bed utilisation rate per hospital."""
    return beds.compute_weekly_utilisation(events(spark, data_dir))


def bed_turnover_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bed idle time between consecutive patients per ward."""
    return beds.compute_turnover_intervals(events(spark, data_dir))


def bed_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays assigned to a bed that was still occupied."""
    return beds.find_double_bookings(events(spark, data_dir))


def bed_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients transitively linked by shared or quickly reused beds, for contact tracing."""
    return beds.find_contact_clusters(events(spark, data_dir))


def admission_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily admissions per hospital and flag days far above the recent baseline."""
    return arrivals.flag_surge_days(events(spark, data_dir))


def arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by department, weekday and hour, for shift planning."""
    return arrivals.build_weekly_heatmap(events(spark, data_dir))


def ward_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wards by how much of the transfer flow reaches them, to find bottlenecks."""
    return ward_network.rank_wards(events(spark, data_dir))


def expected_remaining_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected hours from entering each ward to final discharge."""
    return ward_network.compute_expected_care_hours(events(spark, data_dir))
