"""Merging the landing feeds: latest arrival wins, source priority breaks
ties, invalid rows are quarantined, and a rerun leaves the table unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from diskfleet.plans import landing
from diskfleet.sources.sinks import read_published

T = dt.datetime
DRIVE_SCHEMA = (
    "date string, serial_number string, model string, capacity_bytes bigint, failure int, "
    "vault_id bigint, s9_power_on_hours double, s5_reallocated_sectors double, "
    "s187_reported_uncorrect double, s194_temperature_celsius double, "
    "s197_pending_sectors double, received_at timestamp_ntz"
)
WRAPPED_SCHEMA = (
    "date string, serial_number struct<member0:bigint,member1:string>, model string, "
    "capacity_bytes bigint, failure struct<member0:int,member1:string>, "
    "vault_id struct<member0:bigint,member1:string>, "
    "s9_power_on_hours struct<member0:double,member1:string>, s5_reallocated_sectors double, "
    "s187_reported_uncorrect double, s194_temperature_celsius double, "
    "s197_pending_sectors double, landed_at timestamp_ntz"
)
LINE_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp_ntz"
HEADER = ("date,serial_number,model,capacity_bytes,failure,vault_id,s9_power_on_hours,"
          "s5_reallocated_sectors,s187_reported_uncorrect,s194_temperature_celsius,"
          "s197_pending_sectors")


def feeds(spark):
    table = spark.createDataFrame([
        ("2024-03-29", "S1", "M", 1, 0, 1, 10.0, 0.0, 0.0, 30.0, 0.0, T(2024, 3, 30, 1)),
        ("2024-03-30", "S1", "M", 1, 0, 1, 34.0, 0.0, 0.0, 30.0, 0.0, T(2024, 3, 31, 5)),
        ("junk", "S9", "M", 1, 0, 1, 1.0, 0.0, 0.0, 30.0, 0.0, T(2024, 3, 31, 5)),
    ], DRIVE_SCHEMA)
    wrapped = spark.createDataFrame([
        # A newer version of S1 on 29 March.
        ("2024-03-29", (None, "S1"), "M", 1, (1, None), (1, None), (11.0, None),
         0.0, 0.0, 31.0, 0.0, T(2024, 3, 30, 9)),
        # An older version of S1 on 30 March arriving late: must not win.
        ("2024-03-30", (None, "S1"), "M", 1, (1, None), (1, None), (33.0, None),
         0.0, 0.0, 31.0, 0.0, T(2024, 3, 31, 4)),
    ], WRAPPED_SCHEMA)
    lines = spark.createDataFrame([
        ("f.csv", 1, HEADER, T(2024, 3, 31, 5)),
        # Same arrival time as the table's row: the CSV feed wins the tie.
        ("f.csv", 2, "2024-03-30,S1,M,1,1,1,35.0,0.0,0.0,30.0,0.0", T(2024, 3, 31, 5)),
        ("f.csv", 3, "2024-03-30,S2", T(2024, 3, 31, 5)),
    ], LINE_SCHEMA)
    return table, lines, wrapped


def test_latest_arrival_and_priority(spark):
    table, lines, wrapped = feeds(spark)
    merged = landing.merge_latest(landing.landing_candidates(table, lines, wrapped))
    got = {(r["serial_number"], str(r["day"])): (r["source"], r["s9_power_on_hours"])
           for r in merged.collect()}
    assert got == {("S1", "2024-03-29"): ("wrapped", 11.0), ("S1", "2024-03-30"): ("csv", 35.0)}


def test_ingest_rerun_leaves_table_unchanged(spark, scratch):
    table, lines, wrapped = feeds(spark)
    first = sorted(map(tuple, landing.ingest_landing(spark, table, lines, wrapped, scratch).collect()))
    again = sorted(map(tuple, landing.ingest_landing(spark, table, lines, wrapped, scratch).collect()))
    assert first == again and len(first) == 2
    quarantined = spark.read.parquet(f"{scratch}/quarantine/v=2/rows")
    assert quarantined.where(F.col("serial_number") == "S9").count() == 1
    bad_lines = spark.read.parquet(f"{scratch}/quarantine/v=2/lines")
    assert [r["line_no"] for r in bad_lines.collect()] == [3]
    assert read_published(spark, f"{scratch}/drive_days", landing.merged_schema()).count() == 2
