"""Weekly trends from stored summaries, within their allowed error, and the
matrix of failure counts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from diskfleet.plans import reports, trends
from diskfleet.sources.commits import read_commit
from diskfleet.sources.tables import drive_days
from test_landing import DRIVE_SCHEMA, T


def test_weeks_are_within_the_allowed_error(spark, sf001, scratch):
    import oracle

    trends.add_to_summaries(spark, scratch, drive_days(spark, sf001))
    found = {(r.model, r.week_start): r for r in trends.weekly_model_trends(spark, scratch).collect()}
    exact = oracle.duck(sf001).execute("""
        SELECT model, CAST(date_trunc('week', day) AS DATE), count(DISTINCT serial_number),
               coalesce(list(s9_power_on_hours ORDER BY s9_power_on_hours) FILTER (s9_power_on_hours BETWEEN 0 AND 1000000), [])
        FROM (SELECT *, CASE WHEN length(date) IN (10, 26) THEN TRY_CAST(date[:10] AS DATE) END AS day FROM drive_days)
        WHERE day IS NOT NULL AND model IS NOT NULL GROUP BY ALL""").fetchall()
    assert set(found) == {(m, w) for m, w, *_ in exact}
    close = 0
    for model, week, disks, hours in exact:
        row, hours = found[model, week], np.array(hours)
        off = abs(row.disks_approx - disks)
        close += off <= 0.05 * disks
        assert off <= max(2, 0.15 * disks) and row.n == len(hours)
        slack = math.ceil(len(hours) / 50)
        for name, p in trends.QUARTILES.items():
            if len(hours):
                assert (hours < row[name]).sum() <= p * len(hours) + slack and (hours <= row[name]).sum() >= p * len(hours) - slack
                assert row[name] in hours
            else:
                assert row[name] is None
    assert close >= 0.95 * len(exact)


def test_late_rows_change_only_their_day(spark, scratch):
    def rows(day: str, *serials: str, hours: float | None = 5.0):
        return spark.createDataFrame([(day, s, "M", 1, 0, 7, hours, 0.0, 0.0, 30.0, 0.0, T(2024, 1, 9)) for s in serials], DRIVE_SCHEMA)

    trends.add_to_summaries(spark, scratch, rows("2024-01-01", "A", "B").unionByName(rows("2024-01-03", "A", hours=None)))
    trends.add_to_summaries(spark, scratch, rows("2024-01-03", "A", "C", hours=9.0).unionByName(rows("junk", "Z")))
    assert {p.part: p.written for p in read_commit(spark, scratch).parts} == {"2024-01-01": 1, "2024-01-03": 2}
    assert trends.weekly_model_trends(spark, scratch).collect() == [("M", dt.date(2024, 1, 1), 3, 4, 5.0, 5.0, 9.0)]
    assert trends.add_to_summaries(spark, scratch, rows("junk", "Z")).version == 2


def test_matrix_holds_the_true_counts(spark, sf001):
    df = drive_days(spark, sf001)
    wide = [r.asDict() for r in reports.vault_model_count_matrix(df).collect()]
    top = {r.vault_id for r in reports.top_vaults(df).collect()}
    counts = {(r.vault_id, r.model): r.failures_count for r in reports.vault_model_failure_counts(df).collect() if r.vault_id in top}
    assert {r["vault_id"] for r in wide} == top
    assert {(r["vault_id"], m): n for r in wide for m, n in r.items() if m != "vault_id" and n} == counts


def test_matrix_keeps_odd_model_names(spark):
    rows = [("2024-01-01", str(i), m, 1, 1, 7 + i % 2, 1.0, 0.0, 0.0, 30.0, 0.0, T(2024, 1, 2)) for i, m in enumerate(["a;b", "x", "X", "x", None, "a;b"])]
    found = reports.vault_model_count_matrix(spark.createDataFrame(rows, DRIVE_SCHEMA))
    assert found.columns == ["vault_id", "X", "a;b", "x (2)"]
    assert [tuple(r) for r in found.collect()] == [(7, 1, 1, 0), (8, 0, 1, 2)]
    assert reports.vault_model_count_matrix(spark.createDataFrame([], DRIVE_SCHEMA)).collect() == []
