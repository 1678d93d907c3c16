"""Runnable jobs: one function per query, each taking a session and the
folder (or URI) that holds the tables, and returning a DataFrame.

Jobs that write (reports, ingestion, publishing, streams) put their output in
a fresh run folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.__main__ import main as report_command
from diskfleet.functions.parsing import REPORT_DAY_FORMAT

from diskfleet.plans import (
    landing,
    lifecycle,
    models,
    nightly,
    pipeline,
    quality,
    rates,
    reports,
    revisions,
    risk,
    sensors,
    service,
    sql_reports,
    trends,
)
from diskfleet.sql_command import main as sql_report_command
from diskfleet.sources.csv_feed import file_manifest
from diskfleet.sources.wrapped import union_member_usage
from diskfleet.sources.schema import REPORT_SCHEMAS
from diskfleet.sources.sinks import new_run_folder, read_csv, write_csv
from diskfleet.sources.tables import drive_days, read_table, table_path
from diskfleet.sources.schema import struct_type


def _write_and_return(
    spark: SparkSession, job: str, report: DataFrame, schema_name: str
) -> DataFrame:
    """Writes a report as CSV into a fresh run folder and returns what was
    written, read back with the report's schema (computed only once)."""
    folder = f"{new_run_folder(spark, job)}/{job}"
    write_csv(report, folder)
    return read_csv(spark, folder, struct_type(REPORT_SCHEMAS[schema_name]))


def _by_count(report: DataFrame, count: Column) -> DataFrame:
    """The vault-day report in its stated order, which files do not keep."""
    day = F.to_date("date_of_failure", REPORT_DAY_FORMAT)
    return report.orderBy(count, day.asc_nulls_last(), F.col("vault_id").asc_nulls_last())


# -- the four reports --------------------------------------------------------


def vault_daily_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vault-days with two to four failed rows, written as CSV."""
    report = _write_and_return(
        spark,
        "vault_daily_failures",
        reports.vault_daily_failures(drive_days(spark, tables_dir)),
        "vault_daily_failures",
    )
    return _by_count(report, F.desc("failures_count"))


def top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten models with the most failed rows, written as CSV."""
    return _write_and_return(
        spark, "top_models", reports.top_models(drive_days(spark, tables_dir)), "top_models"
    )


def top_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vaults with the most failed rows and their failed models, written as CSV."""
    return _write_and_return(
        spark, "top_vaults", reports.top_vaults(drive_days(spark, tables_dir)), "top_vaults"
    )


def power_on_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of hours per final-state cohort, written as CSV."""
    return _write_and_return(
        spark,
        "power_on_summary",
        reports.power_on_summary(drive_days(spark, tables_dir)),
        "power_on_summary",
    )


def power_on_summary_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five-number summary of hours per final-state cohort."""
    return reports.power_on_summary(drive_days(spark, tables_dir))


def power_on_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts of hours per cohort."""
    return reports.power_on_box_stats(drive_days(spark, tables_dir))


def latest_disk_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each disk's latest observation."""
    return reports.latest_disk_state(drive_days(spark, tables_dir))


def failed_models_per_vault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-row count and sorted failed models of every vault."""
    return reports.failed_models_per_vault(drive_days(spark, tables_dir))


def vault_model_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed rows per (vault, model) pair."""
    return reports.vault_model_failure_counts(drive_days(spark, tables_dir))


def vault_model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten vaults by models that failed there, one 0/1 column per model."""
    return reports.vault_model_matrix(reports.top_vaults(drive_days(spark, tables_dir)))


def vault_model_count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten vaults by models that failed there, one column of counts per model."""
    return reports.vault_model_count_matrix(drive_days(spark, tables_dir))


def weekly_model_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly disks and hours per model, from daily summaries stored first."""
    root = new_run_folder(spark, "weekly_model_trends")
    trends.add_to_summaries(spark, root, drive_days(spark, tables_dir))
    return trends.weekly_model_trends(spark, root)


def daily_failure_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the vault-day report as CSV, reads it back and sums per day."""
    folder = f"{new_run_folder(spark, 'daily_failure_series')}/vault_daily_failures"
    write_csv(reports.vault_daily_failures(drive_days(spark, tables_dir)), folder)
    published = read_csv(spark, folder, struct_type(REPORT_SCHEMAS["vault_daily_failures"]))
    return reports.daily_failure_series(published)


# -- SQL twins ---------------------------------------------------------------


def sql_vault_daily_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vault-day report as SQL over a registered view, written as CSV."""
    report = _write_and_return(
        spark,
        "sql_vault_daily_failures",
        sql_reports.sql_vault_daily_failures(spark, drive_days(spark, tables_dir)),
        "vault_daily_failures",
    )
    return _by_count(report, F.asc("failures_count"))


def sql_top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-models report as SQL over a registered view, written as CSV."""
    return _write_and_return(
        spark,
        "sql_top_models",
        sql_reports.sql_top_models(spark, drive_days(spark, tables_dir)),
        "top_models",
    )


def sql_top_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-vaults report as SQL over a registered view, written as CSV."""
    return _write_and_return(
        spark,
        "sql_top_vaults",
        sql_reports.sql_top_vaults(spark, drive_days(spark, tables_dir)),
        "top_vaults",
    )


def sql_normalised_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wrapped feed unwrapped by a SQL view."""
    return sql_reports.sql_normalised_view(spark, read_table(spark, tables_dir, "drive_days_wrapped"))


# -- pipeline jobs -------------------------------------------------------------


def run_reports(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Runs the four reports and writes each as CSV; returns rows written per report."""
    out_root = new_run_folder(spark, "run_reports")
    return pipeline.run_reports(spark, table_path(tables_dir, "drive_days"), fmt, out_root)


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the four reports into keyed serving tables; returns their row counts."""
    serving_root = new_run_folder(spark, "publish_reports")
    return pipeline.publish_reports(spark, drive_days(spark, tables_dir), serving_root)


def ingest_drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Parquet and CSV copies of the drive-day table."""
    out_root = new_run_folder(spark, "ingest_drive_days")
    return pipeline.ingest_drive_days(spark, drive_days(spark, tables_dir), out_root)


def format_parity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports on CSV and Parquet copies, compared as multisets."""
    out_root = new_run_folder(spark, "format_parity_check")
    return pipeline.format_parity_check(spark, drive_days(spark, tables_dir), out_root)


# -- rates -------------------------------------------------------------------


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drive_models")


def _vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vaults")


def afr_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per model from distinct disk-days."""
    return rates.afr_by_model(drive_days(spark, tables_dir))


def afr_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per manufacturer of the catalog model."""
    return rates.afr_by_manufacturer(drive_days(spark, tables_dir), _models(spark, tables_dir))


def afr_by_vault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per vault, with datacenter and region."""
    return rates.afr_by_vault(drive_days(spark, tables_dir), _vaults(spark, tables_dir))


def afr_by_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per reported capacity."""
    return rates.afr_by_capacity(drive_days(spark, tables_dir))


def afr_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per whole year of power-on time."""
    return rates.afr_by_age_band(drive_days(spark, tables_dir))


def quarterly_afr_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per model and calendar quarter."""
    return rates.quarterly_afr_by_model(drive_days(spark, tables_dir))


def failure_rollup_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days and failures at vault, datacenter, region and fleet level."""
    return rates.failure_rollup_by_region(drive_days(spark, tables_dir), _vaults(spark, tables_dir))


def cumulative_failures_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed disks per model and day with their running total."""
    return rates.cumulative_failures_by_model(drive_days(spark, tables_dir))


def empirical_bayes_model_afr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model failure rates shrunk toward the fleet rate."""
    return rates.empirical_bayes_model_afr(drive_days(spark, tables_dir))


def vault_failure_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaults failing improbably often for their exposure (Poisson tail)."""
    return rates.vault_failure_outliers(drive_days(spark, tables_dir))


def top_models_by_afr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten models with the highest failure rate among well-exposed models."""
    return rates.top_models_by_afr(drive_days(spark, tables_dir))


def cohort_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rates of disks grouped by the month first seen."""
    return rates.cohort_failure_rates(drive_days(spark, tables_dir))


def kaplan_meier_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier survival of disks per model over days in service."""
    return rates.kaplan_meier_by_model(drive_days(spark, tables_dir))


# -- lifecycle ---------------------------------------------------------------


def fleet_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, disks and failed disks per day, every day of the span."""
    return lifecycle.fleet_daily_counts(drive_days(spark, tables_dir))


def disk_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disk: first and last day, observed and failure days, highest hours."""
    return lifecycle.disk_lifetimes(drive_days(spark, tables_dir))


def disk_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each disk's history."""
    return lifecycle.disk_reporting_gaps(drive_days(spark, tables_dir))


def hours_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days whose power-on hours fell below the previous day's."""
    return lifecycle.hours_regressions(drive_days(spark, tables_dir))


def serial_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disks reported under several vaults or model strings."""
    return lifecycle.serial_identity_conflicts(drive_days(spark, tables_dir))


def false_alarm_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure flags after which the disk kept reporting."""
    return lifecycle.false_alarm_failures(drive_days(spark, tables_dir))


def replacement_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each final failure, the first new disk of its model in its vault within a week."""
    return lifecycle.replacement_matches(drive_days(spark, tables_dir))


def fleet_churn_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disks added and removed per day, removals split by failure."""
    return lifecycle.fleet_churn_daily(drive_days(spark, tables_dir))


def fleet_capacity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed disks and raw bytes per day and media type."""
    return lifecycle.fleet_capacity_daily(drive_days(spark, tables_dir), _models(spark, tables_dir))


def capacity_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported capacities disagreeing with the catalog."""
    return lifecycle.capacity_mismatch(drive_days(spark, tables_dir), _models(spark, tables_dir))


# -- quality -----------------------------------------------------------------


def dedup_drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per disk-day: the most recently received version."""
    return quality.dedup_drive_days(drive_days(spark, tables_dir))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes passing rows to a clean table and failing rows to a quarantine
    table, and returns the quarantine table."""
    folder = new_run_folder(spark, "quarantine_invalid_rows")
    clean, quarantine = quality.split_invalid_rows(drive_days(spark, tables_dir))
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen data-quality counts, one row per check."""
    return quality.data_quality_report(drive_days(spark, tables_dir))


def model_name_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw model strings with their canonical form and catalog entry."""
    return quality.model_name_normalisation(drive_days(spark, tables_dir), _models(spark, tables_dir))


def unknown_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical models the catalog lacks, with their footprint."""
    return quality.unknown_models(drive_days(spark, tables_dir), _models(spark, tables_dir))


def orphan_vault_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vault ids the register lacks, with their footprint."""
    return quality.orphan_vault_rows(drive_days(spark, tables_dir), _vaults(spark, tables_dir))


def model_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct disks and failed rows per model."""
    return quality.model_row_counts(drive_days(spark, tables_dir))


# -- sensors -------------------------------------------------------------------


def smart_pre_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean SMART readings in the weeks before failure against healthy disks."""
    return sensors.smart_pre_failure_profile(drive_days(spark, tables_dir))


def reallocated_sector_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days whose reallocated sectors rose by ten or more in a week."""
    return sensors.reallocated_sector_jumps(drive_days(spark, tables_dir))


def temperature_daily_by_vault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature statistics per vault."""
    return sensors.temperature_daily_by_vault(drive_days(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days much hotter than the rest of their vault that day."""
    return sensors.temperature_anomalies(drive_days(spark, tables_dir))


def impute_power_on_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing power-on hours filled from the same disk's neighbouring days."""
    return sensors.impute_power_on_hours(drive_days(spark, tables_dir))


def smart_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disk-day, the largest SMART z-score against its model."""
    return sensors.smart_anomaly_scores(drive_days(spark, tables_dir))


def hours_at_failure_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact min, median and max of hours at first failure per model."""
    return sensors.hours_at_failure_by_model(drive_days(spark, tables_dir))


def approx_power_on_quantiles_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th percentiles of hours per model."""
    return sensors.approx_power_on_quantiles_by_model(drive_days(spark, tables_dir))


def approx_distinct_disks_by_model_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct disks per model and day."""
    return sensors.approx_distinct_disks_by_model_day(drive_days(spark, tables_dir))


def stratified_sample_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible one-percent sample, drawn within each model."""
    return sensors.stratified_sample_by_model(drive_days(spark, tables_dir))


# -- risk and service ---------------------------------------------------------


def vault_failure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every vault-day's failure count changed as rows arrived."""
    return revisions.vault_failure_revisions(drive_days(spark, tables_dir))


def failure_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-odds of failure by temperature, age and reallocated sectors."""
    return risk.failure_factors(drive_days(spark, tables_dir))


def smart_alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, hits, precision and recall of every possible sensor threshold."""
    return risk.smart_alert_thresholds(drive_days(spark, tables_dir))


def failure_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of failures in one vault by days apart, observed and expected."""
    return risk.failure_clustering(drive_days(spark, tables_dir))


def failure_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each model's failure rate most likely changed."""
    return risk.failure_rate_changes(drive_days(spark, tables_dir))


def spare_stock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spare disks to stock per datacenter and model."""
    return service.spare_stock_plan(drive_days(spark, tables_dir), _vaults(spark, tables_dir))


def warranty_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed disks still under warranty by their power-on time."""
    return service.warranty_claims(drive_days(spark, tables_dir), _models(spark, tables_dir))


# -- landing feeds -------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def _wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drive_days_wrapped")


def load_csv_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes typed rows and quarantined lines; returns the typed rows."""
    folder = new_run_folder(spark, "load_csv_feed")
    rows, bad = landing.load_csv_feed(_lines(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return rows


def load_wrapped_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wrapped landing feed as canonical typed rows."""
    return landing.load_wrapped_feed(_wrapped(spark, tables_dir))


def wrapped_branch_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which union member carries values, and unparsable text, per column."""
    return union_member_usage(_wrapped(spark, tables_dir))


def csv_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file: header, line counts, CR endings, repeated files."""
    return file_manifest(_lines(spark, tables_dir))


def ingest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both landing feeds merged into one row per disk-day, written as a new version."""
    return landing.ingest_landing(
        spark,
        drive_days(spark, tables_dir),
        _lines(spark, tables_dir),
        _wrapped(spark, tables_dir),
        new_run_folder(spark, "ingest_landing"),
    )


def _nightly(job, name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = (drive_days(spark, tables_dir), _lines(spark, tables_dir), _wrapped(spark, tables_dir))
    return job(spark, *inputs, new_run_folder(spark, name))


def nightly_landing_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds merged night by night; what each night did to each day."""
    return _nightly(nightly.nightly_landing_merge, "nightly_landing_merge", spark, tables_dir)


def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feeds merged and the reports published with them; old and new entries."""
    return _nightly(nightly.nightly_report_refresh, "nightly_report_refresh", spark, tables_dir)


def landing_overlap_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the table and the disk-days the wrapped feed resends."""
    return landing.landing_overlap_diff(drive_days(spark, tables_dir), _wrapped(spark, tables_dir))


def vault_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vault-days with five or more failed disks, with their models."""
    return reports.vault_failure_bursts(drive_days(spark, tables_dir))


def rolling_vault_failures_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed disks per vault and day and over the trailing seven days."""
    return rates.rolling_vault_failures_7d(drive_days(spark, tables_dir))


# -- models --------------------------------------------------------------------


def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of failure within 30 days, learnt on one period, scored on the next."""
    return models.failure_risk_model(drive_days(spark, tables_dir))


def remaining_life_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected remaining days of service of every active disk."""
    return models.remaining_life_model(drive_days(spark, tables_dir))


def kmeans_vault_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaults clustered by failure rate, temperature and media mix."""
    return models.kmeans_vault_profiles(
        drive_days(spark, tables_dir), _vaults(spark, tables_dir), _models(spark, tables_dir)
    )


def power_on_summary_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five-number summary of hours per model and cohort."""
    return reports.power_on_summary_by_model(drive_days(spark, tables_dir))


def model_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disks and failed disks per model and day."""
    return lifecycle.model_daily_counts(drive_days(spark, tables_dir))


def submit_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report command on a CSV and on the Parquet copy of the daily
    observations; row counts per format and report."""
    folder = new_run_folder(spark, "submit_reports")
    inputs = {"csv": f"{folder}/input", "parquet": table_path(tables_dir, "drive_days")}
    write_csv(drive_days(spark, tables_dir), inputs["csv"])
    found = None
    for kind, path in inputs.items():
        counts = report_command([kind, path, f"{folder}/{kind}"], spark).select(F.lit(kind).alias("format"), "report", "row_count")
        found = counts if found is None else found.unionByName(counts)
    return found


def submit_sql_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL report command on the wrapped landing feed; the rows it wrote."""
    return sql_report_command([table_path(tables_dir, "drive_days_wrapped"), new_run_folder(spark, "submit_sql_reports")], spark)
