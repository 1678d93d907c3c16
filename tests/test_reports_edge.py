"""The four reports and the chart datasets on a small table of edge cases:
count bounds, ties on the last day, null model, vault, flag and hours."""

from __future__ import annotations

import datetime as dt

import pytest

from diskfleet.plans import reports, sql_reports

EDGE_ROWS = [
    ("2024-01-31", "A1", "MA", 1, 1, 100.0),
    ("2024-01-31", "A2", "MB", 1, 1, 200.0),
    ("2024-01-31", "A3", "MZ", 0, 1, 10.0),
    ("2024-02-01", "A1", "MA", 0, 1, 124.0),
    ("2024-02-01", "B1", "MB", 1, 2, 300.0),
    ("2024-02-01", "B2", "MB", 1, 2, 400.0),
    ("2024-02-01", "B3", "MB", 1, 2, 500.0),
    ("2024-02-01", "B4", "MB", 1, 2, 600.0),
    ("2024-02-01", "C1", "MC", 1, 3, 700.0),
    ("2024-02-01", "C2", "MC", 1, 3, 800.0),
    ("2024-02-01", "C3", "MC", 1, 3, 900.0),
    ("2024-02-01", "C4", "MC", 1, 3, 1000.0),
    ("2024-02-01", "C5", "MC", 1, 3, 9000.0),
    ("2024-02-02", "K1", "MA", 1, 4, None),
    ("2024-02-02", "L1", "MA", 0, 1, 50.0),
    ("2024-02-02", "L1", "MA", 1, 1, 50.0),
    ("2024-02-02", "L2", None, 1, 1, 60.0),
    ("2024-02-02", "N1", "MA", 1, None, 70.0),
    ("2024-02-02", "N2", "MA", None, 4, 80.0),
]
SCHEMA = (
    "date string, serial_number string, model string, failure int, vault_id bigint, "
    "s9_power_on_hours double"
)


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_vault_daily_failures_bounds_and_order(edge):
    assert rows(reports.vault_daily_failures(edge)) == [
        ("01-02-2024", 2, 4),
        ("31-01-2024", 1, 2),
        ("02-02-2024", 1, 2),
    ]


def test_vault_daily_failures_ascending(edge):
    assert rows(reports.vault_daily_failures(edge, ascending=True)) == [
        ("31-01-2024", 1, 2),
        ("02-02-2024", 1, 2),
        ("01-02-2024", 2, 4),
    ]


def test_top_models_counts_rows_and_keeps_null_model(edge):
    assert rows(reports.top_models(edge)) == [("MB", 5), ("MC", 5), ("MA", 4), (None, 1)]


def test_top_vaults_lists_failed_models_only(edge):
    assert rows(reports.top_vaults(edge)) == [
        (3, 5, "MC"),
        (1, 4, "MA;MB"),
        (2, 4, "MB"),
        (4, 1, "MA"),
    ]


def test_power_on_summary_uses_latest_row_per_disk(edge):
    assert rows(reports.power_on_summary(edge)) == [
        (1, 50.0, 200.0, 500.0, 800.0, 9000.0, 13),
        (0, 10.0, 10.0, 10.0, 124.0, 124.0, 2),
    ]


def test_box_stats_whiskers_and_outliers(edge):
    assert rows(reports.power_on_box_stats(edge)) == [
        (1, 50.0, 200.0, 500.0, 800.0, 1000.0, 1),
        (0, 10.0, 10.0, 10.0, 124.0, 124.0, 0),
    ]


def test_daily_series_from_vault_day_report(edge):
    series = reports.daily_failure_series(reports.vault_daily_failures(edge))
    assert rows(series) == [
        (dt.date(2024, 1, 31), 2),
        (dt.date(2024, 2, 1), 4),
        (dt.date(2024, 2, 2), 2),
    ]


def test_vault_model_matrix_marks_presence(edge):
    matrix = reports.vault_model_matrix(reports.top_vaults(edge))
    assert matrix.columns == ["vault_id", "MA", "MB", "MC"]
    assert rows(matrix) == [(1, 1, 1, 0), (2, 0, 1, 0), (3, 0, 0, 1), (4, 1, 0, 0)]


def test_latest_state_tie_prefers_failed_row(edge):
    state = {r["serial_number"]: r for r in reports.latest_disk_state(edge).collect()}
    assert state["L1"]["failure"] == 1
    assert state["A1"]["failure"] == 0 and state["A1"]["s9_power_on_hours"] == 124.0


def test_sql_twins_equal_dataframe_reports(spark, edge):
    assert rows(sql_reports.sql_top_models(spark, edge)) == rows(reports.top_models(edge))
    assert rows(sql_reports.sql_top_vaults(spark, edge)) == rows(reports.top_vaults(edge))
    assert rows(sql_reports.sql_vault_daily_failures(spark, edge)) == rows(
        reports.vault_daily_failures(edge, ascending=True)
    )


def test_no_failed_rows(spark):
    healthy = spark.createDataFrame([("2024-01-01", "A", "M", 0, 1, 5.0)], SCHEMA)
    assert rows(reports.vault_daily_failures(healthy)) == []
    assert rows(reports.top_models(healthy)) == []
    assert rows(reports.top_vaults(healthy)) == []
    assert rows(reports.power_on_summary(healthy)) == [
        (0, 5.0, 5.0, 5.0, 5.0, 5.0, 1)
    ]


def test_results_do_not_depend_on_partitioning(edge):
    once = sorted(rows(reports.vault_daily_failures(edge)))
    spread = sorted(rows(reports.vault_daily_failures(edge.repartition(7))))
    assert once == spread
