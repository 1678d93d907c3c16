"""Nightly jobs: merge landed rows into the drive-day table, rebuild the
reports and publish both together.

The drive-day table is stored day by day. A night's rows touch few days, and
only those that gain or change rows are read and written again, so the work
grows with the feed and not with the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.operators import latest_per_key
from diskfleet.plans.landing import (
    MERGED_COLUMNS,
    MERGED_KEY,
    MERGED_PAYLOAD,
    arrival_order,
    landing_candidates_from,
    merged_schema,
    quarantined_candidates,
    valid_candidates,
)
from diskfleet.plans.pipeline import REPORT_BUILDERS, SERVING_TABLES
from diskfleet.sources.commits import WHOLE, Commit, Part, read_commit, read_parts, write_commit, write_parts
from diskfleet.sources.schema import REPORT_SCHEMAS, struct_type

TABLE = "drive_days"

# The number that stands for an entry of each report.
ENTRY_VALUES = {name: "failures_count" for name in REPORT_BUILDERS} | {"power_on_summary": "count"}
ENTRY_KEYS = [("date_of_failure", "string"), ("vault_id", "bigint"), ("model", "string"), ("failure", "int")]


def stage_feeds(spark: SparkSession, lines: DataFrame, wrapped: DataFrame, folder: str) -> DataFrame:
    """Types both landing feeds once and stores their candidate rows by the
    night they landed (``landed_on``). Rows without a day or serial number and
    malformed CSV lines go to ``quarantine_rows`` and ``quarantine_lines``."""
    csv_rows, bad_lines = landing_candidates_from("csv", lines)
    wrapped_rows, _ = landing_candidates_from("wrapped", wrapped)
    staged = csv_rows.unionByName(wrapped_rows).withColumn("landed_on", F.to_date("arrival_at"))
    staged.write.mode("overwrite").partitionBy("landed_on").parquet(f"{folder}/candidates")
    bad_lines.write.mode("overwrite").parquet(f"{folder}/quarantine_lines")
    candidates = spark.read.schema(staged.schema).parquet(f"{folder}/candidates")
    quarantined_candidates(candidates).write.mode("overwrite").parquet(f"{folder}/quarantine_rows")
    return valid_candidates(candidates)


def merge_days(
    spark: SparkSession, root: str, current: Commit, candidates: DataFrame, days: list[dt.date] | None = None
) -> tuple[list[Part], list[tuple]]:
    """Merges candidate rows into the days they belong to and writes those
    that gain or change rows, without committing them. ``days`` are the days of
    the candidates; if not given, they are looked up.

    Returns the table's parts after the merge, and for every day that has
    candidates (day, ``added`` keys that it lacked, ``replaced`` keys whose row
    gives way, ``kept`` keys whose stored row stays, rows of the day). A
    candidate equal to the stored row in all columns changes nothing.
    """
    schema, stored = struct_type(merged_schema()), current.of(TABLE)
    candidates = valid_candidates(candidates)
    if days is None:
        # An empty table has no rows to merge with, whatever the days are.
        days = [r[0] for r in candidates.select("day").distinct().collect()] if stored else []
    before = read_parts(spark, root, [stored[d] for d in map(str, days) if d in stored], schema)
    both = before.withColumn("_stored", F.lit(True)).unionByName(
        candidates.select(*before.columns).withColumn("_stored", F.lit(False))
    )
    merged = latest_per_key(
        both, MERGED_KEY, arrival_order(), payload=[*MERGED_PAYLOAD, "_stored"],
        extra_aggs=[F.bool_or("_stored").alias("_known"), F.bool_and("_stored").alias("_untouched")],
    ).persist(StorageLevel.DISK_ONLY)  # counted, then written
    counts = sorted(merged.groupBy("day").agg(
        F.count_if(~F.col("_known")).alias("added"),
        F.count_if(F.col("_known") & ~F.col("_stored")).alias("replaced"),
        F.count_if(F.col("_stored") & ~F.col("_untouched")).alias("kept"),
        F.count(F.lit(1)).alias("day_rows"),
    ).collect())
    changed = {str(r["day"]): r["day_rows"] for r in counts if r["added"] or r["replaced"]}
    if changed:
        version = current.version + 1
        rows = merged.where(F.col("day").cast("string").isin(*changed)).select(*MERGED_COLUMNS, "arrival_at", "source")
        write_parts(rows, root, TABLE, version, by="day")
        stored = stored | {day: Part(TABLE, day, version, n) for day, n in changed.items()}
    merged.unpersist()
    return list(stored.values()), [tuple(r) for r in counts]


def read_drive_days(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The merged drive-day table as last committed, or as of ``version``."""
    return read_parts(spark, root, read_commit(spark, root, version).of(TABLE).values(), struct_type(merged_schema()))


def nightly_landing_merge(
    spark: SparkSession, drive_days: DataFrame, lines: DataFrame, wrapped: DataFrame, root: str
) -> DataFrame:
    """Merges both landing feeds night by night, in order of landing, each with
    a commit of its own; ``drive_days`` is the table before the first night.

    Returns what every night did to every day it has rows for. A stopped run
    goes on from the last committed night: merging a night again changes
    nothing and commits nothing.
    """
    current = read_commit(spark, root)
    candidates = stage_feeds(spark, lines, wrapped, f"{root}/staged")
    landed = candidates.where(F.col("landed_on").isNotNull())
    nights = sorted(landed.groupBy("landed_on").agg(F.collect_set("day")).collect())
    base, _ = landing_candidates_from("table", drive_days)
    log = []
    for night, days in [(None, None), *nights]:
        rows = base if night is None else candidates.where(F.col("landed_on") == night)
        parts, counts = merge_days(spark, root, current, rows, days)
        if set(parts) != set(current.parts):
            current = write_commit(spark, root, Commit(current.version + 1, tuple(parts)))
        if night is not None:
            log += [(night, *count) for count in counts]
    return spark.createDataFrame(log, "landed_on date, day date, added bigint, replaced bigint, kept bigint, day_rows bigint")


def merge_and_publish(spark: SparkSession, root: str, candidates: DataFrame) -> Commit:
    """Merges candidate rows, rebuilds the four reports on the merged table and
    commits the table and its reports together. Entries that have left a
    report leave its serving table. Without changes nothing is committed."""
    current = read_commit(spark, root)
    parts, _ = merge_days(spark, root, current, candidates)
    if current.version and set(parts) == set(current.of(TABLE).values()):
        return current
    version = current.version + 1
    table = read_parts(spark, root, parts, struct_type(merged_schema()))
    for name, build in REPORT_BUILDERS.items():
        serving, schema = SERVING_TABLES[name][0], struct_type(REPORT_SCHEMAS[name])
        report = build(table)
        write_parts(report.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), root, serving, version)
        rows = spark.read.schema(schema).parquet(f"{root}/{serving}/v={version}").count()
        parts.append(Part(serving, WHOLE, version, rows))
    return write_commit(spark, root, Commit(version, tuple(parts)))


def read_reports(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The four reports by name, all of the same commit (default: the last)."""
    commit = read_commit(spark, root, version)
    return {
        name: read_parts(spark, root, commit.of(serving).values(), struct_type(REPORT_SCHEMAS[name]))
        for name, (serving, _) in SERVING_TABLES.items()
    }


def report_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every entry of either version of the reports, with its count in both."""
    found = None
    for name in REPORT_BUILDERS:
        for values, reports in (("old_value", old), ("new_value", new)):
            entries = reports[name]
            keys = [(F.col(k) if k in SERVING_TABLES[name][1] else F.lit(None).cast(t)).alias(k) for k, t in ENTRY_KEYS]
            value = F.col(ENTRY_VALUES[name]).cast("bigint")
            both = [(value if v == values else F.lit(None).cast("bigint")).alias(v) for v in ("old_value", "new_value")]
            entries = entries.select(F.lit(name).alias("report"), *keys, *both)
            found = entries if found is None else found.unionByName(entries)
    # Grouping matches null keys with each other.
    return found.groupBy("report", *[k for k, _ in ENTRY_KEYS]).agg(
        F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
    )


def nightly_report_refresh(
    spark: SparkSession, drive_days: DataFrame, lines: DataFrame, wrapped: DataFrame, root: str
) -> DataFrame:
    """From landed feeds to published reports in one job; returns how the
    reports' entries changed.

    ``drive_days`` is merged and published first, if ``root`` does not hold it
    already, then both feeds. A second run on the same inputs finds nothing to
    merge, leaves all tables as they are and returns the same changes: those
    of the last commit.
    """
    merge_and_publish(spark, root, landing_candidates_from("table", drive_days)[0])
    last = merge_and_publish(spark, root, stage_feeds(spark, lines, wrapped, f"{root}/staged"))
    return report_changes(read_reports(spark, root, max(1, last.version - 1)), read_reports(spark, root, last.version))
