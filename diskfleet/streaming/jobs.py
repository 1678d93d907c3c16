"""Streaming jobs over drive-day rows and the landing feeds.

Rows arrive over time. A row is on time when it has a valid day and arrives
before that day's start plus the lateness horizon (72 hours); later rows
are dropped. Every micro-batch groups its own on-time rows and writes the
groups; readers add them up, so they see open days too, and no job holds the
groups of open days in memory.

What is final is written once, to a table of its own that only grows: finished
days (``final``), alerts (``alerts``) and passed rows (``passed``). Readers get
it from :func:`written_once`. Rows are expected in order of arrival, from one
micro-batch to the next.

Every job reads a streaming DataFrame and, once the available input is
drained, returns its result so far, open days included. A restart on the same
folder goes on where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from diskfleet.functions import day_start, format_day
from diskfleet.operators import failed
from diskfleet.plans.landing import (
    MERGED_COLUMNS,
    merged_schema,
    landing_candidates_from,
    merge_latest,
)
from diskfleet.sources.csv_feed import parse_csv_lines
from diskfleet.sources.schema import CANONICAL_COLUMNS, struct_type
from diskfleet.sources.sinks import publish, read_published
from diskfleet.sources.tables import with_day
from diskfleet.streaming.output import BatchOutput, run_groups, run_to_completion

LATENESS_HOURS = 72


def horizon(day: Column | str = "day") -> Column:
    """The instant after which rows of ``day`` are too late."""
    return day_start(day) + F.expr(f"INTERVAL {LATENESS_HOURS} HOURS")


def on_time(df: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Rows with a valid day that arrived before the day's horizon."""
    typed = with_day(df)
    return typed.where(F.col("day").isNotNull() & (F.col(arrival) < horizon("day")))


def _closed_by(instant: datetime) -> date:
    """The last day whose horizon is not after ``instant``. Comparing days with
    it, not horizons, lets a reader skip stored rows of other days."""
    return (instant - timedelta(hours=LATENESS_HOURS)).date()


# -- what is written once ------------------------------------------------------

VAULT_DAYS = [("date_of_failure", "string"), ("vault_id", "bigint"), ("failures_count", "bigint")]
FLEET_DAYS = [("day", "date"), ("rows", "bigint"), ("disks", "bigint"), ("failed_disks", "bigint")]
ALERTS = [("vault_id", "bigint"), ("day", "date"), ("alert_at", "timestamp_ntz")]
SEEN = [("seen", "timestamp_ntz")]


def written_once(spark: SparkSession, work_dir: str, name: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The rows that a job has made final so far: ``final``, ``alerts`` or ``passed``."""
    return BatchOutput(spark, work_dir).read(name, struct_type(columns)).drop("batch")


def _finish_days(
    output: BatchOutput, schema: StructType, result: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Writes a day's result in the micro-batch that first sees a row arrive
    after its horizon. No row of the day counts from then on, and no other
    micro-batch writes the day."""

    def finish(changed: DataFrame, batch_id: int) -> None:
        output.write("seen", batch_id, changed.agg(F.max("seen").alias("seen")))
        earlier = F.when(F.col("batch") < batch_id, F.col("seen"))
        before, now = output.read("seen", struct_type(SEEN)).agg(F.max(earlier), F.max("seen")).first()
        passed = F.lit(False) if now is None else F.col("day") <= F.lit(_closed_by(now))
        if before is not None:
            passed = passed & (F.col("day") > F.lit(_closed_by(before)))
        known = output.read("groups", schema).where(F.col("batch") <= batch_id)
        output.write("final", batch_id, result(known.where(passed)))

    return finish


# -- vault-day failure report ------------------------------------------------


def stream_vault_daily_failures(
    spark: SparkSession, stream: DataFrame, work_dir: str, lo: int = 2, hi: int = 4
) -> DataFrame:
    """Vault-days with ``lo`` to ``hi`` on-time failed rows, over the stream.
    ``final`` gets the vault-days of every finished day once."""

    def group(rows: DataFrame) -> DataFrame:
        # Healthy rows count as 0, as they tell how far the stream has come.
        return on_time(rows).groupBy("day", F.col("vault_id").cast("bigint").alias("vault_id")).agg(
            F.count_if(failed()).alias("failures_count"), F.max("received_at").alias("seen")
        )

    def report(vault_days: DataFrame) -> DataFrame:
        counts = vault_days.groupBy("day", "vault_id").agg(F.sum("failures_count").cast("bigint").alias("failures_count"))
        return counts.where(F.col("failures_count").between(lo, hi)).select(
            format_day("day").alias("date_of_failure"), "vault_id", "failures_count"
        )

    output = BatchOutput(spark, work_dir)
    return report(run_groups(stream, group, output, _finish_days(output, group(stream).schema, report)))


# -- daily fleet counts --------------------------------------------------------


def stream_fleet_daily_counts(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Rows, disks and failed disks per day from on-time rows. ``final`` gets
    every finished day once."""

    def group(rows: DataFrame) -> DataFrame:
        return on_time(rows).groupBy("day", "serial_number").agg(
            F.count(F.lit(1)).alias("rows"), F.bool_or(failed()).alias("failed"), F.max("received_at").alias("seen")
        )

    def counts(disk_days: DataFrame) -> DataFrame:
        disks = disk_days.groupBy("day", "serial_number").agg(F.sum("rows").alias("rows"), F.bool_or("failed").alias("failed"))
        return disks.groupBy("day").agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("disks"),
            F.count_if("failed").alias("failed_disks"),
        )

    output = BatchOutput(spark, work_dir)
    return counts(run_groups(stream, group, output, _finish_days(output, group(stream).schema, counts)))


# -- failure alerts --------------------------------------------------------------


def _second_failure(failures: Column | str) -> Column:
    """When the second disk of a list of (received_at, serial_number) failed;
    null while only one has."""
    first = F.array_min(failures)
    others = F.filter(failures, lambda f: f["serial_number"] != first["serial_number"])
    return F.array_min(others)["received_at"]


def stream_failure_alerts(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """One alert per vault-day, raised when its second disk fails on time;
    ``failed_disks`` counts the day's failed disks over the whole stream.

    Stored of a vault-day are its failed rows' disks and arrivals. The
    micro-batch that brings the second disk writes the alert to ``alerts``;
    vault-days that have one there never get another.
    """

    def group(rows: DataFrame) -> DataFrame:
        failures = on_time(rows).where(failed() & F.col("vault_id").isNotNull())
        return failures.groupBy("day", F.col("vault_id").cast("bigint").alias("vault_id")).agg(
            F.collect_set(F.struct("received_at", "serial_number")).alias("failures")
        )

    output = BatchOutput(spark, work_dir)

    def vault_days(found: DataFrame) -> DataFrame:
        return found.groupBy("vault_id", "day").agg(F.flatten(F.collect_list("failures")).alias("failures"))

    def alert(changed: DataFrame, batch_id: int) -> None:
        known = output.read("alerts", struct_type(ALERTS)).where(F.col("batch") < batch_id)
        stored = output.read("groups", group(stream).schema).where(F.col("batch") <= batch_id)
        touched = stored.join(changed.select("vault_id", "day"), ["vault_id", "day"], "left_semi")
        fired = vault_days(touched).select("vault_id", "day", _second_failure("failures").alias("alert_at"))
        output.write("alerts", batch_id, fired.where(F.col("alert_at").isNotNull()).join(known, ["vault_id", "day"], "left_anti"))

    days = vault_days(run_groups(stream, group, output, alert))
    disks = F.size(F.array_distinct(F.col("failures.serial_number"))).cast("bigint")
    alerts = written_once(spark, work_dir, "alerts", ALERTS)
    return alerts.join(days.select("vault_id", "day", disks.alias("failed_disks")), ["vault_id", "day"])


# -- de-duplication ----------------------------------------------------------------

PASSED = list(zip(
    ["serial_number", "day", "model", "capacity_bytes", "failure", "vault_id",
     "s9_power_on_hours", "s5_reallocated_sectors", "s187_reported_uncorrect",
     "s194_temperature_celsius", "s197_pending_sectors", "received_at"],
    ["string", "date", "string", "bigint", "int", "bigint", "double", "double", "double",
     "double", "double", "timestamp_ntz"],
))


def stream_dedup_drive_days(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Passes the earliest on-time row of each (serial_number, day), once.

    Every micro-batch takes the earliest of its own rows and appends those to
    ``passed`` whose disk-day isn't there yet. Only days that can still
    receive rows are looked up, so what is remembered ends with the horizon.
    """
    output, schema = BatchOutput(spark, work_dir), struct_type(PASSED)
    payload = [c for c, _ in PASSED if c not in ("serial_number", "day", "received_at")]

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = on_time(batch).select("serial_number", "day", F.struct("received_at", *payload).alias("first"))
        oldest = batch.agg(F.min("received_at")).first()[0]
        if oldest is not None:
            known = output.read("passed", schema).where((F.col("batch") < batch_id) & (F.col("day") > F.lit(_closed_by(oldest))))
            # A passed disk-day has no row here, which tells it from a new one.
            rows = rows.unionByName(known.select("serial_number", "day"), allowMissingColumns=True)
        earliest = rows.groupBy("serial_number", "day").agg(F.min("first").alias("first"), F.count_if(F.col("first").isNull()).alias("passed"))
        new = earliest.where(F.col("passed") == 0).select("serial_number", "day", "first.*")
        output.write("passed", batch_id, new.select(*[F.col(c).cast(t).alias(c) for c, t in PASSED]))

    run_to_completion(stream, append, f"{output.root}/checkpoint")
    return written_once(spark, work_dir, "passed", PASSED)


# -- CSV landing -------------------------------------------------------------------

CSV_ROWS = [
    ("file_name", "string"), ("line_no", "int"), ("landed_at", "timestamp_ntz"), ("day", "date"),
    ("serial_number", "string"), ("model", "string"), ("capacity_bytes", "bigint"),
    ("failure", "int"), ("vault_id", "bigint"), ("s9_power_on_hours", "double"),
    ("s5_reallocated_sectors", "double"), ("s187_reported_uncorrect", "double"),
    ("s194_temperature_celsius", "double"), ("s197_pending_sectors", "double"),
]
CSV_QUARANTINE = [
    ("file_name", "string"), ("line_no", "int"), ("landed_at", "timestamp_ntz"),
    ("line", "string"), ("reason", "string"),
]


def stream_csv_landing(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Typed rows of every landed CSV file, each file processed once."""
    output = BatchOutput(spark, work_dir)

    def land(lines: DataFrame, batch_id: int) -> None:
        # Every landed file is one source file, so its header and data lines
        # are always in the same micro-batch.
        lines.persist()
        rows, bad = parse_csv_lines(lines, validate=False)
        output.write("rows", batch_id, rows)
        output.write("quarantine", batch_id, bad)
        lines.unpersist()

    run_to_completion(stream, land, f"{output.root}/checkpoint")
    return output.read("rows", struct_type(CSV_ROWS)).drop("batch")


def csv_landing_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Lines quarantined by a CSV landing run in ``work_dir``."""
    return BatchOutput(spark, work_dir).read("quarantine", struct_type(CSV_QUARANTINE)).drop("batch")


# -- landing upsert ----------------------------------------------------------------

CANDIDATE_COLUMNS = CANONICAL_COLUMNS + ["arrival_at", "source"]
FEEDS = ("csv", "wrapped")


def land_feed(spark: SparkSession, feed: str, stream: DataFrame, work_dir: str) -> None:
    """Writes, per micro-batch of one feed, the latest version of each
    disk-day it carries (a delta) and its quarantined rows."""
    output = BatchOutput(spark, f"{work_dir.rstrip('/')}/{feed}")

    def land(batch: DataFrame, batch_id: int) -> None:
        # Typed again for each output: that takes less time than to keep the rows.
        candidates, bad_lines = landing_candidates_from(feed, batch)
        no_key = F.col("day").isNull() | F.col("serial_number").isNull()
        output.write("quarantine", batch_id, candidates.where(no_key))
        if bad_lines is not None:
            output.write("bad_lines", batch_id, bad_lines)
        output.write("delta", batch_id, merge_latest(candidates))

    run_to_completion(stream, land, f"{output.root}/checkpoint")


def landing_table(spark: SparkSession, base: DataFrame, work_dir: str) -> DataFrame:
    """The canonical table as of the last micro-batch of either feed.

    Merged on read: the base table plus every delta written so far, latest
    arrival per (serial_number, day) winning and, on equal arrival, csv over
    wrapped over table. A late, older version never replaces a newer one.
    """
    union = landing_candidates_from("table", base)[0].select(*CANDIDATE_COLUMNS)
    for feed in FEEDS:
        deltas = BatchOutput(spark, f"{work_dir.rstrip('/')}/{feed}").read("delta", struct_type(merged_schema()))
        union = union.unionByName(deltas.select(*CANDIDATE_COLUMNS))
    return merge_latest(union)


def stream_landing_upsert(
    spark: SparkSession,
    base: DataFrame,
    csv_stream: DataFrame,
    wrapped_stream: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Keeps the canonical table current while both landing feeds stream in.

    Every micro-batch shows in :func:`landing_table` once it is written. After
    the feeds are drained the merged table is written as a new complete
    version and returned.
    """
    for feed, stream in zip(FEEDS, (csv_stream, wrapped_stream)):
        land_feed(spark, feed, stream, work_dir)
    table = f"{work_dir.rstrip('/')}/table"
    publish(
        spark, table, landing_table(spark, base, work_dir), ["serial_number", "day"], merged_schema(),
        mode="replace", unique_by_construction=True,
    )
    return read_published(spark, table, merged_schema()).select(*MERGED_COLUMNS, "arrival_at", "source")
