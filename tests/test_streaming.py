"""Streaming jobs: results equal the batch definition, survive a restart
between files, and a replayed micro-batch changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from diskfleet import streaming
from diskfleet.plans import reports
from diskfleet.streaming import jobs
from diskfleet.streaming.jobs import on_time
from diskfleet.streaming.output import BatchOutput

SCHEMA = (
    "date string, serial_number string, model string, capacity_bytes bigint, failure int, "
    "vault_id bigint, s9_power_on_hours double, s5_reallocated_sectors double, "
    "s187_reported_uncorrect double, s194_temperature_celsius double, "
    "s197_pending_sectors double, received_at timestamp_ntz"
)


def row(day, serial, failure, vault, received):
    return (day, serial, "M", 1, failure, vault, 1.0, 0.0, 0.0, 30.0, 0.0, received)


T = dt.datetime
# Three arrival files: the second resends one disk-day, the third holds a
# row that arrives after its day's 72-hour horizon.
FILES = [
    [
        row("2024-01-01", "A", 1, 7, T(2024, 1, 1, 5)),
        row("2024-01-01", "B", 1, 7, T(2024, 1, 1, 6)),
        row("2024-01-01", "C", 0, 7, T(2024, 1, 1, 7)),
    ],
    [
        row("2024-01-01", "A", 1, 7, T(2024, 1, 2, 5)),
        row("2024-01-02", "A", 1, 7, T(2024, 1, 2, 6)),
        row("2024-01-02", "B", 1, 8, T(2024, 1, 2, 7)),
        row("bad", "D", 1, 7, T(2024, 1, 2, 8)),
    ],
    [
        row("2024-01-01", "C", 1, 7, T(2024, 1, 4, 1)),
        row("2024-01-05", "A", 0, 7, T(2024, 1, 5, 1)),
    ],
]


def write_files(spark, folder, files, first=0):
    for i, rows in enumerate(files, start=first):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


@pytest.fixture()
def feed(spark, scratch):
    folder = f"{scratch}/feed"
    write_files(spark, folder, FILES)
    return folder


def batch_table(spark):
    return spark.createDataFrame([r for f in FILES for r in f], SCHEMA)


def stream_of(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    return streaming.file_stream(spark, folder, schema)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_on_time_filter(spark):
    kept = on_time(batch_table(spark)).select("serial_number", "received_at").collect()
    assert ("C", T(2024, 1, 4, 1)) not in [tuple(r) for r in kept]
    assert len(kept) == 7


def test_vault_daily_failures_equals_batch_on_time_rows(spark, feed, scratch):
    got = streaming.stream_vault_daily_failures(spark, stream_of(spark, feed), f"{scratch}/job")
    want = reports.vault_daily_failures(on_time(batch_table(spark)))
    assert rows(got) == rows(want) == [("01-01-2024", 7, 3)]


def test_no_groups_are_held_between_batches(spark, feed, scratch):
    for name in ("stream_fleet_daily_counts", "stream_vault_daily_failures", "stream_failure_alerts"):
        getattr(streaming, name)(spark, stream_of(spark, feed), f"{scratch}/{name}")
        kept = os.listdir(f"{scratch}/{name}/checkpoint")
        assert "offsets" in kept and "state" not in kept


def test_dedup_treats_missing_serials_as_one_disk(spark, scratch):
    """Disks without a serial number count as one disk, in later files too."""
    files = [[row("2024-01-01", None, 0, 7, T(2024, 1, 1, 5))], [row("2024-01-01", None, 1, 7, T(2024, 1, 1, 6)), row("2024-01-02", None, 0, 7, T(2024, 1, 2, 6))]]
    write_files(spark, f"{scratch}/feed", files)
    passed = streaming.stream_dedup_drive_days(spark, stream_of(spark, f"{scratch}/feed"), f"{scratch}/job")
    assert sorted((r["day"].day, r["failure"]) for r in passed.collect()) == [(1, 0), (2, 0)]


def test_fleet_counts_resume_after_stop(spark, scratch):
    folder = f"{scratch}/feed"
    write_files(spark, folder, FILES[:1])
    work = f"{scratch}/job"
    streaming.stream_fleet_daily_counts(spark, stream_of(spark, folder), work)
    write_files(spark, folder, FILES[1:], first=1)
    resumed = streaming.stream_fleet_daily_counts(spark, stream_of(spark, folder), work)
    assert rows(resumed) == [
        (dt.date(2024, 1, 1), 4, 3, 2),
        (dt.date(2024, 1, 2), 2, 2, 2),
        (dt.date(2024, 1, 5), 1, 1, 0),
    ]


def test_repeated_batch_replaces_its_rows(spark, scratch):
    output = BatchOutput(spark, f"{scratch}/out")
    table = batch_table(spark)
    assert output.read("rows", table.schema).count() == 0
    for batch_id in (0, 1, 1):
        output.write("rows", batch_id, table)
    assert output.read("rows", table.schema).count() == 2 * table.count()


def test_row_dated_in_the_future_closes_no_open_day(spark, scratch):
    files = [FILES[0] + [row("2030-01-01", "Z", 1, 7, T(2024, 1, 1, 8))], FILES[1], FILES[2]]
    write_files(spark, f"{scratch}/feed", files)
    got = streaming.stream_vault_daily_failures(spark, stream_of(spark, f"{scratch}/feed"), f"{scratch}/job")
    assert rows(got) == [("01-01-2024", 7, 3)]


def test_landing_table_shows_every_micro_batch(spark, scratch):
    def landed(day, serial, hours, at):
        text = lambda v: (None, v)
        return (day, text(serial), "M", 1, (0, None), (7, None), (hours, None), 0.0, 0.0, 30.0, 0.0, at)

    union = "struct<member0:{}, member1:string>"
    schema = (
        f"date string, serial_number {union.format('bigint')}, model string, capacity_bytes bigint, "
        f"failure {union.format('int')}, vault_id {union.format('bigint')}, s9_power_on_hours {union.format('double')}, "
        "s5_reallocated_sectors double, s187_reported_uncorrect double, s194_temperature_celsius double, "
        "s197_pending_sectors double, landed_at timestamp_ntz"
    )
    base = batch_table(spark).where("serial_number = 'C' and failure = 0")
    seen = []
    # The second file brings a newer version, the third a late, older one.
    for i, (hours, hour) in enumerate([(5.0, 9), (6.0, 11), (4.0, 10)]):
        file = spark.createDataFrame([landed("2024-01-01", "C", hours, T(2024, 1, 1, hour))], schema)
        file.coalesce(1).write.parquet(f"{scratch}/feed/part={i}")
        stream = streaming.file_stream(spark, f"{scratch}/feed", file.schema)
        streaming.land_feed(spark, "wrapped", stream, f"{scratch}/job")
        table = streaming.landing_table(spark, base, f"{scratch}/job")
        seen.append([r["s9_power_on_hours"] for r in table.collect()])
    assert seen == [[5.0], [6.0], [6.0]]


def test_dedup_passes_earliest_and_alerts_fire_once(spark, feed, scratch):
    passed = streaming.stream_dedup_drive_days(spark, stream_of(spark, feed), f"{scratch}/d")
    keys = [(r["serial_number"], r["day"], r["received_at"]) for r in passed.collect()]
    assert ("A", dt.date(2024, 1, 1), T(2024, 1, 1, 5)) in keys
    assert len(keys) == len(set((k[0], k[1]) for k in keys)) == 6
    alerts = streaming.stream_failure_alerts(spark, stream_of(spark, feed), f"{scratch}/a")
    assert rows(alerts) == [(7, dt.date(2024, 1, 1), T(2024, 1, 1, 6), 2)]


def test_final_results_are_written_once(spark, scratch):
    """The tables of finished days, alerts and passed rows, after every file and
    each time with a restart: rows are added and never written again."""
    files = [*FILES, [row("2024-01-05", "A", 1, 7, T(2024, 1, 5, 9)), row("2024-01-05", "A", 1, 7, T(2024, 1, 5, 10)),
                      row("2024-01-02", "C", 1, 7, T(2024, 1, 5, 11)), row("2024-01-05", "B", 1, 7, T(2024, 1, 5, 12))]]
    runs = {
        "days": (streaming.stream_fleet_daily_counts, "final", jobs.FLEET_DAYS),
        "vaults": (streaming.stream_vault_daily_failures, "final", jobs.VAULT_DAYS),
        "alerts": (streaming.stream_failure_alerts, "alerts", jobs.ALERTS),
        "passed": (streaming.stream_dedup_drive_days, "passed", jobs.PASSED),
    }
    written = {name: [] for name in runs}
    for i, file in enumerate(files):
        write_files(spark, f"{scratch}/feed", [file], first=i)
        for name, (job, table, columns) in runs.items():
            job(spark, stream_of(spark, f"{scratch}/feed"), f"{scratch}/{name}")
            found = streaming.written_once(spark, f"{scratch}/{name}", table, columns)
            written[name].append([r[:4] for r in rows(found)])
    first, second = (dt.date(2024, 1, 1), 4, 3, 2), (dt.date(2024, 1, 2), 2, 2, 2)
    # The third file has a row that arrives three days after both days' start.
    assert written["days"] == [[], [], [first, second], [first, second]]
    assert written["vaults"] == [[], [], [("01-01-2024", 7, 3)], [("01-01-2024", 7, 3)]]
    alert, later = (7, dt.date(2024, 1, 1), T(2024, 1, 1, 6)), (7, dt.date(2024, 1, 5), T(2024, 1, 5, 12))
    assert written["alerts"] == [[alert], [alert], [alert], [alert, later]]
    keys = [[(r[0], r[1].day) for r in step] for step in written["passed"]]
    assert keys == [
        [("A", 1), ("B", 1), ("C", 1)],
        [("A", 1), ("A", 2), ("B", 1), ("B", 2), ("C", 1)],
        [("A", 1), ("A", 2), ("A", 5), ("B", 1), ("B", 2), ("C", 1)],
        [("A", 1), ("A", 2), ("A", 5), ("B", 1), ("B", 2), ("B", 5), ("C", 1)],
    ]
