"""Physical-plan properties the reports rely on at scale: filters and
column pruning reach the Parquet scan, top-k never sorts globally, the
latest row per disk is an aggregate with map-side combining, not a window."""

from __future__ import annotations

import os

from diskfleet.operators import latest_disk_days
from diskfleet.plans import lifecycle, quality, rates, reports
from diskfleet.sources.csv_feed import parse_csv_lines
from diskfleet.sources.schema import DATA_COLUMN_NAMES
from diskfleet.sources.tables import drive_days, read_table, with_day


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_failed_filter_and_pruning_reach_scan(spark, sf001):
    text = plan(reports.vault_daily_failures(drive_days(spark, sf001)))
    assert "PushedFilters: [IsNotNull(failure), EqualTo(failure,1)]" in text
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "s5_reallocated_sectors" not in read and "model" not in read


def test_top_vaults_is_one_scan_and_no_join(spark, sf001):
    text = plan(reports.top_vaults(drive_days(spark, sf001)))
    assert "Join" not in text
    assert text.count("FileScan parquet") == 1
    assert "TakeOrderedAndProject" in text


def test_latest_row_is_partial_aggregate_not_window(spark, sf001):
    text = plan(reports.latest_disk_state(drive_days(spark, sf001)))
    assert "Window" not in text
    assert "partial_max" in text


def test_disk_days_are_shuffled_before_they_are_sorted(spark, sf001):
    """No input split is sorted whole to combine rows that hardly repeat."""
    rows = with_day(drive_days(spark, sf001)).where("day is not null")
    text = plan(latest_disk_days(rows, ["model"]))
    assert text.count("Exchange") == 1
    assert "Sort" not in text[text.index("Exchange"):]
    assert "SortAggregate" not in plan(lifecycle.fleet_churn_daily(rows))


def test_rates_shuffle_on_disk_day_first(spark, sf001):
    text = plan(rates.afr_by_model(drive_days(spark, sf001)))
    assert "Join" not in text
    assert "hashpartitioning(model" in text and "serial_number" in text


def test_lookup_join_is_broadcast(spark, sf001):
    models = spark.read.parquet(os.path.join(sf001, "drive_models.parquet"))
    text = plan(rates.afr_by_manufacturer(drive_days(spark, sf001), models))
    assert "BroadcastHashJoin" in text


def test_combined_reports_read_the_table_once(spark, sf001):
    rows = drive_days(spark, sf001)
    for build in (quality.data_quality_report, lifecycle.fleet_daily_counts,
                  lifecycle.fleet_churn_daily):
        assert plan(build(rows)).count("FileScan parquet") == 1, build.__name__
    vaults = spark.read.parquet(os.path.join(sf001, "vaults.parquet"))
    rollup = plan(rates.failure_rollup_by_region(rows, vaults))
    assert rollup.count("FileScan parquet") == 2


def test_csv_fields_are_picked_once(spark, sf001):
    """Generated code stays small enough to be compiled: no parser repeats the
    search for its column or the look-up of its field."""
    rows, _ = parse_csv_lines(read_table(spark, sf001, "csv_lines"), validate=False)
    logical = rows._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("array_position") <= 1
    assert logical.count("element_at(") <= len(DATA_COLUMN_NAMES)
