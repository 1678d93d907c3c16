"""Loaders, parsers and sinks: formats, header binding, text coercion,
publishing and the CSV and wrapped landing feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from diskfleet.functions import decimal_number, integral_number, parse_day
from diskfleet.plans import pipeline, reports
from diskfleet.sources.csv_feed import file_manifest, parse_csv_lines
from diskfleet.sources.schema import REPORT_SCHEMAS
from diskfleet.sources.sinks import publish, read_csv, read_published
from diskfleet.sources.tables import load_drive_days, with_day
from diskfleet.sources.wrapped import union_member_usage, unwrap_unions


def one_col(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_day_shapes(spark):
    got = one_col(
        spark,
        ["2024-01-31", "2024-01-31T13:05:59.123456", "2024-02-30T00:00:00.000000",
         "2024-02-30", "2024", "junk", "", None, "2024-01-31T00:00:00", " 2024-01-31"],
        parse_day,
    )
    d = dt.date(2024, 1, 31)
    assert got == [d, d, None, None, None, None, None, None, None, None]


def test_parse_day_takes_whole_texts_without_a_format(spark):
    """Parsers that are given a format take most of the time of a scan."""
    texts = ["2024-01-31\n", "2024-01-31T13:05:59.123456\n", "2024-1-31", "12024-01-1", "2023-02-29", "2024-02-29"]
    assert one_col(spark, texts, parse_day) == [None] * 5 + [dt.date(2024, 2, 29)]
    assert "yyyy" not in str(parse_day("date"))


def test_integral_and_decimal_text(spark):
    assert one_col(spark, ["1", "01", "1.0", " 1", "x", "", "1.5", None], integral_number) == [
        1, 1, 1, 1, None, None, None, None
    ]
    assert one_col(spark, ["123.0", "n/a", "-", "", " 12.5 ", "7"], decimal_number) == [
        123.0, None, None, None, 12.5, 7.0
    ]


def test_unknown_format_is_rejected(spark, scratch):
    with pytest.raises(ValueError, match="unsupported format"):
        load_drive_days(spark, scratch, "json")


def test_csv_binds_by_header_and_drops_extras(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as fh:
        fh.write("vault_id,extra,failure,serial_number,date,model,s9_power_on_hours\n")
        fh.write("7,zz,01,S1,2024-01-31T00:00:00.000000,M 1,12.0\n")
        fh.write("7,zz,x,S2,2024-01-31,M 1,\n")
    df = load_drive_days(spark, path, "CSV")
    assert "extra" not in df.columns
    got = sorted(tuple(r) for r in df.select("serial_number", "failure", "vault_id", "day",
                                             "s9_power_on_hours").collect())
    assert got == [("S1", 1, 7, dt.date(2024, 1, 31), 12.0), ("S2", None, 7, dt.date(2024, 1, 31), None)]


def test_missing_required_column_is_named(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as fh:
        fh.write("date,serial_number\n2024-01-31,S1\n")
    with pytest.raises(ValueError, match="failure"):
        load_drive_days(spark, path, "csv")
    with open(path, "w") as fh:
        fh.write("date,serial_number,failure,model,s9_power_on_hours\n2024-01-31,S1,1,M,5\n")
    with pytest.raises(ValueError, match="vault_id"):
        pipeline.run_reports(spark, path, "csv", os.path.join(scratch, "out"))


def test_csv_and_parquet_copies_agree(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "drive_days.parquet"))
    result = pipeline.format_parity_check(spark, raw, scratch)
    assert all(r["equal"] and r["rows_csv"] == r["rows_parquet"] for r in result.collect())


def test_run_reports_counts_and_rerun(spark, sf001, scratch):
    path = os.path.join(sf001, "drive_days.parquet")
    first = {r["report"]: r["row_count"] for r in
             pipeline.run_reports(spark, path, "Parquet", scratch).collect()}
    raw = spark.read.parquet(path)
    assert first["top_models"] == reports.top_models(raw).count()
    assert first["power_on_summary"] == 2
    again = {r["report"]: r["row_count"] for r in
             pipeline.run_reports(spark, path, "parquet", scratch).collect()}
    assert first == again


# Repeated rows, and rows without a day, vault, model, flag or hours.
ODD_ROWS = [
    ("2024-03-29", "S1", "MA", 1, 7, 10.0),
    ("2024-03-29", "S1", "MA", 1, 7, 10.0),
    ("2024-03-29", "S2", None, 1, 7, None),
    ("2024-03-30", "S3", "MB", 1, None, 5.0),
    ("2024-03-30", "S4", "", 1, None, 6.0),
    (None, "S5", None, 1, 8, 7.0),
    (None, None, "MB", 1, 8, 7.0),
    ("2024-03-30", "S6", "MB", 0, 7, 8.0),
    ("2024-03-30", "S7", "MB", None, 7, 9.0),
]


def odd_rows(spark):
    return spark.createDataFrame(
        ODD_ROWS, "date string, serial_number string, model string, failure int, vault_id bigint, s9_power_on_hours double"
    )


def test_reports_on_failures_share_a_scan(spark, scratch, counted, monkeypatch):
    rows = with_day(odd_rows(spark)).drop("date")
    loaded, read = counted(rows, "failure")
    monkeypatch.setattr(pipeline, "load_drive_days", lambda *args, **named: loaded)
    pipeline.run_reports(spark, "unused", "csv", scratch)
    assert read.value == 2 * len(ODD_ROWS)  # for the failures and for the hours
    for name, build in pipeline.REPORT_BUILDERS.items():
        written = [tuple(r) for r in read_csv(spark, os.path.join(scratch, name)).collect()]
        expected = [tuple(None if v is None else str(v) for v in r) for r in build(rows).collect()]
        assert sorted(written, key=repr) == sorted(expected, key=repr), name


def test_parity_check_computes_each_report_once(spark, scratch, counted, monkeypatch):
    load, reads = pipeline.load_drive_days, []

    def loaded(*args, **named):
        rows, read = counted(load(*args, **named), "failure")
        reads.append(read)
        return rows

    monkeypatch.setattr(pipeline, "load_drive_days", loaded)
    result = pipeline.format_parity_check(spark, odd_rows(spark), scratch)
    assert [tuple(r) for r in result.collect()] == [
        ("vault_daily_failures", 3, 3, True),
        ("top_models", 4, 4, True),
        ("top_vaults", 2, 2, True),
        ("power_on_summary_exact", 2, 2, True),
    ]
    # Each copy is read for the failures and for the hours.
    assert [read.value for read in reads] == [2 * len(ODD_ROWS)] * 2


def test_multisets_differ_by_how_often_rows_occur(spark):
    a, b = (
        spark.createDataFrame(rows, "model string, failures_count bigint")
        for rows in ([("MA", 1), ("MA", 1), (None, 2), ("MB", None)], [("MA", 1), (None, 2), ("MB", None), ("MC", 1), (None, None)])
    )
    assert tuple(pipeline._multiset_diff(a, b).first()) == (4, 5, 3)
    assert tuple(pipeline._multiset_diff(a.limit(0), b.limit(0)).first()) == (0, 0, 0)


def test_publish_upsert_replace_and_duplicates(spark, scratch):
    schema = REPORT_SCHEMAS["top_models"]
    table = os.path.join(scratch, "serving")
    a = spark.createDataFrame([("MA", 3), ("MB", 2), (None, 1)], "model string, failures_count bigint")
    publish(spark, table, a, ["model"], schema)
    publish(spark, table, a, ["model"], schema)
    assert sorted(map(tuple, read_published(spark, table, schema).collect()), key=repr) == sorted(
        [("MA", 3), ("MB", 2), (None, 1)], key=repr
    )
    b = spark.createDataFrame([("MA", 9), (None, 4)], "model string, failures_count bigint")
    publish(spark, table, b, ["model"], schema)
    got = {r["model"]: r["failures_count"] for r in read_published(spark, table, schema).collect()}
    assert got == {"MA": 9, "MB": 2, None: 4}
    publish(spark, table, b, ["model"], schema, mode="replace")
    got = {r["model"]: r["failures_count"] for r in read_published(spark, table, schema).collect()}
    assert got == {"MA": 9, None: 4}
    dup = spark.createDataFrame([("MA", 1), ("MA", 2)], "model string, failures_count bigint")
    with pytest.raises(ValueError, match="more than once"):
        publish(spark, table, dup, ["model"], schema)


def test_wrapped_unions_give_same_value_from_either_member(spark):
    rows = [
        ({"member0": 123, "member1": None}, {"member0": 1, "member1": None}),
        ({"member0": None, "member1": "123"}, {"member0": None, "member1": " 1.0"}),
        ({"member0": None, "member1": "AB1"}, {"member0": None, "member1": "x"}),
        (None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "serial_number struct<member0:bigint,member1:string>, "
        "failure struct<member0:int,member1:string>",
    )
    got = [tuple(r) for r in unwrap_unions(df).collect()]
    assert got == [("123", 1), ("123", 1), ("AB1", None), (None, None)]
    usage = {r["column"]: tuple(r)[1:] for r in union_member_usage(df).collect()}
    assert usage["failure"] == (1, 1, 2, 1, 0)
    fixed = unwrap_unions(df, {"serial_number": "member1", "failure": "member0"}).collect()
    assert [tuple(r) for r in fixed] == [(None, 1), ("123", None), ("AB1", None), (None, None)]


# Made-up landed CSV files for the test: shuffled header with an extra
# column, a CR line ending, an empty line, a truncated line, a retry copy.
LINES = [
    ("f1.csv", 1, "serial_number,failure,date,vault_id,model,capacity_bytes,s9_power_on_hours,"
                  "s5_reallocated_sectors,s187_reported_uncorrect,s194_temperature_celsius,"
                  "s197_pending_sectors,pod_slot\r"),
    ("f1.csv", 2, "S1, 1,2024-03-29,10, M 1 ,100,5.0,0.0,,30.0,,x\r"),
    ("f1.csv", 3, ""),
    ("f1.csv", 4, "S2,0,2024-03-29\r"),
    ("f2.csv", 1, "date,serial_number,model,capacity_bytes,failure,vault_id,s9_power_on_hours,"
                  "s5_reallocated_sectors,s187_reported_uncorrect,s194_temperature_celsius,"
                  "s197_pending_sectors"),
    ("f2.csv", 2, "2024-03-30T00:00:00.000000,S3,M2,-1,1.0,11,n/a,,,,"),
    ("f2.retry-1.csv", 1, "date,serial_number,model,capacity_bytes,failure,vault_id,s9_power_on_hours,"
                          "s5_reallocated_sectors,s187_reported_uncorrect,s194_temperature_celsius,"
                          "s197_pending_sectors"),
    ("f2.retry-1.csv", 2, "2024-03-30T00:00:00.000000,S3,M2,-1,1.0,11,n/a,,,,"),
]


@pytest.fixture()
def lines(spark):
    ts = dt.datetime(2024, 3, 30, 1, 0, 0)
    return spark.createDataFrame(
        [(f, n, line, ts) for f, n, line in LINES],
        "file_name string, line_no int, line string, landed_at timestamp_ntz",
    )


def test_csv_feed_binds_fields_and_quarantines(lines):
    typed, bad = parse_csv_lines(lines)
    got = sorted((r["file_name"], r["serial_number"], r["failure"], r["vault_id"], r["model"],
                  r["s9_power_on_hours"], r["day"]) for r in typed.collect())
    assert got == [
        ("f1.csv", "S1", 1, 10, "M 1", 5.0, dt.date(2024, 3, 29)),
        ("f2.csv", "S3", 1, 11, "M2", None, dt.date(2024, 3, 30)),
        ("f2.retry-1.csv", "S3", 1, 11, "M2", None, dt.date(2024, 3, 30)),
    ]
    assert sorted((r["line_no"], r["reason"]) for r in bad.collect()) == [
        (3, "empty_line"), (4, "field_count")
    ]


def test_csv_feed_rejects_header_without_required_column(spark):
    df = spark.createDataFrame(
        [("f.csv", 1, "date,serial_number", dt.datetime(2024, 1, 1))],
        "file_name string, line_no int, line string, landed_at timestamp_ntz",
    )
    with pytest.raises(ValueError, match="model"):
        parse_csv_lines(df)


def test_file_manifest_counts_and_copies(lines):
    got = {r["file_name"]: r for r in file_manifest(lines).collect()}
    assert got["f1.csv"]["columns"] == 12 and got["f1.csv"]["crlf"] is True
    assert (got["f1.csv"]["data_lines"], got["f1.csv"]["valid_lines"]) == (3, 1)
    assert got["f2.csv"]["same_as"] == "f2.retry-1.csv"
    assert got["f2.retry-1.csv"]["same_as"] == "f2.csv"
    assert got["f1.csv"]["same_as"] is None


def test_ingest_partitioned_by_day_round_trips(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "drive_days.parquet"))
    back = pipeline.ingest_drive_days(spark, raw, scratch, partition_by_day=True)
    assert back.count() == raw.count()
    csv = pipeline.load_copy(spark, scratch, "csv")
    cols = ["day", "serial_number", "failure", "vault_id", "s9_power_on_hours"]
    assert back.select(*cols).exceptAll(csv.select(*cols)).count() == 0


def test_publish_reports_counts_and_republish(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "drive_days.parquet"))
    first = {r["table_name"]: r["row_count"] for r in
             pipeline.publish_reports(spark, raw, scratch).collect()}
    assert first == {
        "vault_failures": reports.vault_daily_failures(raw).count(),
        "top_failure_models": reports.top_models(raw).count(),
        "top_failure_per_vault_models": reports.top_vaults(raw).count(),
        "percentiles": 2,
    }
    again = {r["table_name"]: r["row_count"] for r in
             pipeline.publish_reports(spark, raw, scratch).collect()}
    assert again == first
    tables = pipeline.read_serving_tables(spark, scratch)
    assert {name: df.count() for name, df in tables.items()} == first
    assert tables["percentiles"].columns == [
        "failure", "min", "percentile_25", "percentile_50", "percentile_75", "max", "count"
    ]


def test_csv_copy_keeps_empty_text_apart_from_null(spark, scratch):
    rows = spark.createDataFrame(
        [("2024-01-01", "A", "", 1, 1, 1.0, T0), ("2024-01-01", "B", None, 1, 1, None, T0),
         ("2024-01-01", "C", " M ", 0, 2, 2.5e9, T0)],
        "date string, serial_number string, model string, failure int, vault_id bigint, "
        "s9_power_on_hours double, received_at timestamp_ntz",
    )
    pipeline.ingest_drive_days(spark, rows, scratch)
    back = pipeline.load_copy(spark, scratch, "csv")
    got = sorted((r["serial_number"], r["model"], r["s9_power_on_hours"]) for r in back.collect())
    assert got == [("A", "", 1.0), ("B", None, None), ("C", " M ", 2.5e9)]


T0 = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
