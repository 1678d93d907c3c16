"""Nightly jobs: only touched days are rewritten, reruns change nothing, a
stopped night leaves no trace, and reports of two runs never mix."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from diskfleet.plans import nightly
from diskfleet.plans.landing import landing_candidates_from
from diskfleet.sources import commits
from test_landing import DRIVE_SCHEMA, WRAPPED_SCHEMA, T, feeds


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_nights_are_merged_in_order(spark, scratch):
    table, lines, wrapped = feeds(spark)
    log = nightly.nightly_landing_merge(spark, table, lines, wrapped, scratch)
    assert rows(log) == [
        (day(30), day(29), 0, 1, 0, 1),  # a newer version of S1
        (day(31), day(30), 0, 1, 0, 1),  # the CSV row wins, the older wrapped one doesn't count
    ]
    current = commits.read_commit(spark, scratch)
    assert current.version == 3
    # The second night wrote its own day only.
    assert {p.part: p.written for p in current.parts} == {"2024-03-29": 2, "2024-03-30": 3}
    assert [r.source for r in nightly.read_drive_days(spark, scratch).orderBy("day").collect()] == ["wrapped", "csv"]
    assert [r.source for r in nightly.read_drive_days(spark, scratch, 1).orderBy("day").collect()] == ["table", "table"]
    quarantined = spark.read.parquet(f"{scratch}/staged/quarantine_lines")
    assert [r.line_no for r in quarantined.collect()] == [3]


def test_first_load_reads_the_table_once(spark, scratch, counted):
    table, lines, wrapped = feeds(spark)
    table, read = counted(table, "date")
    nightly.nightly_landing_merge(spark, table, lines, wrapped, scratch)
    assert read.value == 3


def test_odd_rows_of_a_night(spark, scratch):
    """Repeated rows count once; rows without a day, a disk or a time of
    landing are not merged, and a night of such rows changes nothing."""
    table, lines, _ = feeds(spark)

    def sent(day, disk, hours, landed):
        return (day, (None, disk), None, 1, None, (None, "x"), (hours, None), None, None, None, None, landed)

    wrapped = spark.createDataFrame([
        sent("2024-03-29", "S2", 5.0, T(2024, 3, 30, 9)),
        sent("2024-03-29", "S2", 5.0, T(2024, 3, 30, 9)),
        sent("2024-03-28", "S1", None, T(2024, 3, 30, 9)),
        sent("2024-03-29", "S3", 5.0, None),
        sent(None, "S1", 5.0, T(2024, 4, 2)),
        sent("2024-03-29", None, 5.0, T(2024, 4, 2)),
    ], WRAPPED_SCHEMA)
    log = nightly.nightly_landing_merge(spark, table, lines.where("line_no = 1"), wrapped, scratch)
    assert [tuple(r) for r in log.collect()] == [(day(30), day(28), 1, 0, 0, 1), (day(30), day(29), 1, 0, 0, 2)]
    assert commits.read_commit(spark, scratch).version == 2
    assert spark.read.parquet(f"{scratch}/staged/quarantine_rows").count() == 2


def test_merging_again_commits_nothing(spark, scratch):
    inputs = feeds(spark)
    nightly.nightly_landing_merge(spark, *inputs, scratch)
    before = commits.read_commit(spark, scratch), rows(nightly.read_drive_days(spark, scratch))
    again = nightly.nightly_landing_merge(spark, *inputs, scratch)
    assert [r[2:5] for r in rows(again)] == [(0, 0, 1), (0, 0, 1)]
    assert before == (commits.read_commit(spark, scratch), rows(nightly.read_drive_days(spark, scratch)))


def test_stopped_night_is_merged_by_the_next_run(spark, scratch, monkeypatch):
    inputs = feeds(spark)
    nightly.nightly_landing_merge(spark, *inputs, f"{scratch}/whole")
    write = nightly.write_commit

    def stop(session, root, commit):
        if commit.version == 3:
            raise RuntimeError("stopped")
        return write(session, root, commit)

    monkeypatch.setattr(nightly, "write_commit", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_landing_merge(spark, *inputs, f"{scratch}/halved")
    assert commits.read_commit(spark, f"{scratch}/halved").version == 2
    assert os.path.isdir(f"{scratch}/halved/drive_days/v=3")  # written, but not seen
    assert [r.source for r in nightly.read_drive_days(spark, f"{scratch}/halved").orderBy("day").collect()] == ["wrapped", "table"]
    monkeypatch.setattr(nightly, "write_commit", write)
    nightly.nightly_landing_merge(spark, *inputs, f"{scratch}/halved")
    assert rows(nightly.read_drive_days(spark, f"{scratch}/halved")) == rows(nightly.read_drive_days(spark, f"{scratch}/whole"))


def failures(spark, failed: int, received: int):
    return spark.createDataFrame(
        [("2024-03-29", f"S{i}", "M", 1, int(i < failed), 7, 10.0 + i, 0.0, 0.0, 30.0, 0.0, T(2024, 3, received)) for i in range(6)], DRIVE_SCHEMA
    )


def publish(spark, root, table):
    return nightly.merge_and_publish(spark, root, landing_candidates_from("table", table)[0])


def test_reports_change_together(spark, scratch, monkeypatch):
    publish(spark, scratch, failures(spark, 3, 29))
    first = {name: rows(df) for name, df in nightly.read_reports(spark, scratch).items()}
    assert first["vault_daily_failures"] == [("29-03-2024", 7, 3)]
    with monkeypatch.context() as patch:  # stopped after all reports are written
        patch.setattr(nightly, "write_commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            publish(spark, scratch, failures(spark, 5, 30))
    assert {name: rows(df) for name, df in nightly.read_reports(spark, scratch).items()} == first
    assert publish(spark, scratch, failures(spark, 5, 30)).version == 2
    assert publish(spark, scratch, failures(spark, 5, 30)).version == 2
    changes = nightly.report_changes(nightly.read_reports(spark, scratch, 1), nightly.read_reports(spark, scratch))
    assert rows(changes) == sorted([
        ("vault_daily_failures", "29-03-2024", 7, None, None, 3, None),  # five are no longer two to four
        ("top_models", None, None, "M", None, 3, 5),
        ("top_vaults", None, 7, None, None, 3, 5),
        ("power_on_summary", None, None, None, 0, 3, 1),
        ("power_on_summary", None, None, None, 1, 3, 5),
    ], key=repr)


def test_refresh_twice_returns_the_same_changes(spark, scratch):
    inputs = feeds(spark)
    first = rows(nightly.nightly_report_refresh(spark, *inputs, scratch))
    assert ("top_models", None, None, "M", None, None, 2) in first  # the feeds bring the first failures
    assert rows(nightly.nightly_report_refresh(spark, *inputs, scratch)) == first
    assert commits.read_commit(spark, scratch).version == 2
