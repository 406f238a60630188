"""Dashboard KPI and reporting queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import disclosure, estimates
from wardflow.plans import kpi_history, kpis
from wardflow.plans.end_to_end import run_all_layers
from wardflow.queries.dataset import AS_OF, events, load_star, table_path
from wardflow.scratch import new_scratch_path
from wardflow.sources import topic
from wardflow.sources.table_folder import publish_table


def topic_to_dashboard_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Replay the topic messages through all layers and return the KPIs by department."""
    messages = topic.replay(spark, table_path(data_dir, "topic_messages"))
    return kpis.department_figures(
        run_all_layers(messages, new_scratch_path(spark, "layers"), now)
    )


def kpi_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight SQL views over the star schema and return the union of their rows."""
    star = load_star(spark, data_dir)
    kpis.publish_views(star)
    return kpis.dashboard_feed(star)


def kpi_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of facts with a bed whose patient is still admitted, by gender."""
    return kpis.bed_occupancy(load_star(spark, data_dir))


def kpi_bed_turnover_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions per distinct bed, by gender."""
    return kpis.bed_turnover_rate(load_star(spark, data_dir))


def kpi_patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently admitted patients by gender."""
    return kpis.patient_demographics(load_star(spark, data_dir))


def kpi_avg_treatment_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean length of stay by department and gender under both of its view names."""
    view_names = ["avg_treatment_duration", "treatment_duration_summary"]
    kpis.publish_views(load_star(spark, data_dir), *view_names)
    return spark.table(kpis.VIEW_PREFIX + view_names[0])


def kpi_treatment_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chart's mean length of stay view and query it in SQL, as a dashboard would."""
    kpis.publish_views(load_star(spark, data_dir), "treatment_duration_summary")
    return spark.sql(f"SELECT * FROM {kpis.VIEW_PREFIX}treatment_duration_summary")


def kpi_patient_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by day and gender."""
    return kpis.patient_volume_trend(load_star(spark, data_dir))


def kpi_department_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently admitted patients by department and gender."""
    return kpis.department_inflow(load_star(spark, data_dir))


def kpi_overstay_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays longer than 50 hours by department and gender."""
    return kpis.overstay_patients(load_star(spark, data_dir))


def kpi_drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all measures at every grouping level of hospital, department and gender."""
    return kpis.drilldown_cube(load_star(spark, data_dir))


def kpi_age_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's age distribution, with the length of stay per age band."""
    return kpis.age_band_mix(load_star(spark, data_dir))


def kpi_nightly_history(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each department's patient, admitted and overstay counts as of every past midnight."""
    return kpi_history.compute_nightly_kpis(events(spark, data_dir), now)


def overstay_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's ten longest overstays among currently admitted patients."""
    return kpis.overstay_worklist(load_star(spark, data_dir))


def publishable_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-anonymous patient counts (k=10) for external release by merging small groups."""
    return disclosure.compute_k_anonymous_counts(events(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per hospital and month, with totals."""
    return estimates.estimate_distinct_patients(events(spark, data_dir))


def approx_rolling_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per department and estimate rolling 28-day patient counts from them."""
    sketches = estimates.build_daily_patient_sketches(events(spark, data_dir))
    stored_sketches = publish_table(
        sketches, new_scratch_path(spark, "sketches"), "daily_patient_sketches"
    )
    return estimates.estimate_rolling_distinct_patients(stored_sketches)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of length of stay per ward."""
    return estimates.estimate_stay_quantiles(load_star(spark, data_dir))


def approx_heavy_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs with implausibly high event counts, such as placeholder IDs."""
    return estimates.find_frequent_patients(events(spark, data_dir))
