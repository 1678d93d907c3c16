"""Rows that are rare in telemetry: headers that lack columns, reports over
several files, models that differ in case, bands without a reading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from diskfleet import jobs
from diskfleet.__main__ import main
from diskfleet.plans import reports, sensors
from diskfleet.sources import csv_feed
from diskfleet.sources.sinks import read_csv, write_csv
from diskfleet.sources.tables import load_drive_days


def test_header_without_optional_columns(spark):
    lines = [
        ("a.csv", 1, "date,serial_number,model,failure,vault_id"),
        ("a.csv", 2, "2024-01-02,S1,M1,1,7"),
        ("a.csv", 3, "2024-01-02,S1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string").withColumn(
        "landed_at", F.lit("2024-01-03").cast("timestamp_ntz")
    )
    rows, bad = csv_feed.parse_csv_lines(df, validate=False)
    assert [(r.serial_number, r.failure, r.s9_power_on_hours) for r in rows.collect()] == [("S1", 1, None)]
    assert [r.line_no for r in bad.collect()] == [3]


def test_report_order_survives_files(spark, tmp_path):
    rows = [(f"2024-01-{1 + i % 28:02d}", f"S{i}-{k}", "M", 1, i) for i in range(300) for k in range(2 + i % 3)]
    df = spark.createDataFrame(rows, "date string, serial_number string, model string, failure int, vault_id long")
    df.write.parquet(str(tmp_path / "drive_days.parquet"))
    got = [tuple(r) for r in jobs.vault_daily_failures(spark, str(tmp_path)).collect()]
    assert len(got) == 300
    assert got == sorted(got, key=lambda r: (-r[2], r[0][6:] + r[0][3:5] + r[0][:2], r[1]))


def test_matrix_with_models_that_differ_in_case(spark, tmp_path):
    top = spark.createDataFrame([(1, 3, "M1;m1"), (2, 1, "m1"), (3, 1, "")], "vault_id long, failures_count long, list_of_models string")
    matrix = reports.vault_model_matrix(top)
    assert matrix.columns == ["vault_id", "M1", "m1 (2)"]
    assert [tuple(r) for r in matrix.collect()] == [(1, 1, 1), (2, 0, 1), (3, 0, 0)]


def test_sample_ignores_partitioning(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/drive_days.parquet").select("serial_number", "date", "model", "received_at")
    one = sensors.stratified_sample_by_model(rows, fraction=0.02, seed=3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        many = sensors.stratified_sample_by_model(spark.read.parquet(f"{sf001}/drive_days.parquet").select(*rows.columns), fraction=0.02, seed=3)
        assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_command_rejects_unknown_names(spark, tmp_path):
    for arguments in (["orc", "in", str(tmp_path / "out")], ["csv", "in", str(tmp_path / "out"), "top_disks"]):
        with pytest.raises(SystemExit):
            main(arguments, spark)
    assert not (tmp_path / "out").exists()


def test_csv_copy_keeps_line_breaks(spark, scratch):
    # Texts made up for the test: breaks, percent signs and literal codes.
    texts = ["a\nb", "a\r\nb", "50%", "%0A", "%\n", "%250D", "", None, " a "]
    table = spark.createDataFrame([("2024-01-01", t, 0) for t in texts], "date string, serial_number string, failure int")
    write_csv(table, f"{scratch}/csv")
    back = [r["serial_number"] for r in read_csv(spark, f"{scratch}/csv").collect()]
    loaded = [r["serial_number"] for r in load_drive_days(spark, f"{scratch}/csv", "csv").collect()]
    assert sorted(back, key=repr) == sorted(loaded, key=repr) == sorted(texts, key=repr)


def test_sample_of_a_partitioned_table_is_drawn_row_by_row(spark, tmp_path):
    """Files of different partitions have equal names and equally many rows."""
    spark.range(40_000).selectExpr("'M' as model", "id", "id % 40 as part").repartition(1).write.partitionBy("part").parquet(str(tmp_path / "t"))
    sample = sensors.stratified_sample_by_model(spark.read.parquet(str(tmp_path / "t")), fraction=0.01, seed=1)
    places = {r.id // 40 for r in sample.collect()}
    assert len(places) > 200
