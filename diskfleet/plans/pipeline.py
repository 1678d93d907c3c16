"""End-to-end jobs: ingest, run the reports, publish, check format parity."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.plans import reports
from diskfleet.sources.schema import CANONICAL_COLUMNS, REPORT_SCHEMAS, canonical_schema
from diskfleet.sources.sinks import publish, read_csv, read_published, write_csv
from diskfleet.sources.tables import load_drive_days, with_day

REPORT_NAMES = ["vault_daily_failures", "top_models", "top_vaults", "power_on_summary"]

# Columns the four reports read; a loaded file must carry all of them.
REPORT_COLUMNS = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"]

REPORT_BUILDERS = {
    "vault_daily_failures": reports.vault_daily_failures,
    "top_models": reports.top_models,
    "top_vaults": reports.top_vaults,
    "power_on_summary": reports.power_on_summary,
}

# Reports that read failed rows only, and the columns they need.
FAILURE_REPORTS = {"vault_daily_failures", "top_models", "top_vaults"}
FAILURE_COLUMNS = ["day", "vault_id", "model", "failure"]

# Serving tables and their keys, one per report.
SERVING_TABLES = {
    "vault_daily_failures": ("vault_failures", ["date_of_failure", "vault_id"]),
    "top_models": ("top_failure_models", ["model"]),
    "top_vaults": ("top_failure_per_vault_models", ["vault_id"]),
    "power_on_summary": ("percentiles", ["failure"]),
}


def canonical(drive_days: DataFrame, arrival: str = "received_at") -> DataFrame:
    """The canonical typed table: ``day`` instead of ``date`` text, every
    other column unchanged; one output row per input row."""
    schema = canonical_schema(arrival)
    typed = with_day(drive_days)
    # Columns the input lacks are kept as typed nulls.
    return typed.select(
        *[
            (F.col(f.name) if f.name in typed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


# Rows per Parquet file when writing one folder per day.
MAX_ROWS_PER_FILE = 5_000_000


def ingest_drive_days(
    spark: SparkSession, drive_days: DataFrame, out_root: str, partition_by_day: bool = False
) -> DataFrame:
    """Writes the canonical table as Parquet (optionally partitioned by day)
    and as CSV with a header, and returns the Parquet copy read back.

    Partitioned by day, each task sorts its rows by day locally (no
    shuffle) so it writes one day at a time, and files are capped in rows;
    a day holding a large share of the rows is still written by many tasks.
    """
    table = canonical(drive_days)
    parquet_path = f"{out_root}/parquet"
    if partition_by_day:
        writer = (
            table.sortWithinPartitions("day")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .partitionBy("day")
        )
    else:
        writer = table.write.mode("overwrite")
    writer.parquet(parquet_path)
    write_csv(table, f"{out_root}/csv")
    back = spark.read.parquet(parquet_path)
    return back.select(*CANONICAL_COLUMNS, "received_at")


def load_copy(spark: SparkSession, out_root: str, fmt: str) -> DataFrame:
    """Reads back one copy written by :func:`ingest_drive_days`."""
    return load_drive_days(spark, f"{out_root}/{fmt.lower()}", fmt)


def kept_failures(rows: DataFrame) -> DataFrame:
    """The failed rows of a loaded table, for several of the
    ``FAILURE_REPORTS``. The first of them scans the table and keeps these few
    rows on disk for the others, until ``unpersist``."""
    return reports.failed_rows(rows).select(*FAILURE_COLUMNS).persist(StorageLevel.DISK_ONLY)


def run_reports(
    spark: SparkSession,
    input_path: str,
    fmt: str,
    out_root: str,
    names: list[str] | None = None,
) -> DataFrame:
    """Loads drive-day rows in ``fmt`` and writes each report as CSV under
    ``out_root/<report>``, overwriting that folder.

    The loaded rows are scanned once for all reports on failed rows and once
    for the summary of hours; both push their filter and projection to the
    scan, which costs less than caching the whole table. Any failure raises.
    Returns (report, row_count) rows, the counts read back from the written
    folders.
    """
    names = names or REPORT_NAMES
    unknown = [n for n in names if n not in REPORT_BUILDERS]
    if unknown:
        raise ValueError(f"unknown report(s): {', '.join(unknown)}")
    rows = load_drive_days(spark, input_path, fmt, required=REPORT_COLUMNS)
    failures = kept_failures(rows) if len(FAILURE_REPORTS & set(names)) > 1 else rows
    counts = []
    try:
        for name in names:
            path = f"{out_root}/{name}"
            write_csv(REPORT_BUILDERS[name](failures if name in FAILURE_REPORTS else rows), path)
            counts.append((name, read_csv(spark, path).count()))
    finally:
        failures.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


def publish_reports(
    spark: SparkSession,
    drive_days: DataFrame,
    serving_root: str,
    mode: str = "upsert",
) -> DataFrame:
    """Merges the four reports into their keyed serving tables.

    Returns (table_name, row_count) after publishing, counted from the
    published versions.
    """
    out = []
    for name in REPORT_NAMES:
        table, key = SERVING_TABLES[name]
        path = f"{serving_root}/{table}"
        version = publish(
            spark, path, REPORT_BUILDERS[name](drive_days), key, REPORT_SCHEMAS[name], mode
        )
        out.append((table, spark.read.parquet(f"{path}/v={version}").count()))
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def read_serving_tables(spark: SparkSession, serving_root: str) -> dict[str, DataFrame]:
    """The latest complete version of each serving table, by table name,
    with its typed columns (empty when nothing was published yet)."""
    return {
        table: read_published(spark, f"{serving_root}/{table}", REPORT_SCHEMAS[name])
        for name, (table, _) in SERVING_TABLES.items()
    }


PARITY_REPORTS = {
    "vault_daily_failures": reports.vault_daily_failures,
    "top_models": reports.top_models,
    "top_vaults": reports.top_vaults,
    "power_on_summary_exact": reports.power_on_summary,
}


def _multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: how many rows ``a`` and ``b`` have (``rows_a``, ``rows_b``),
    and how many different rows occur more often in one of them (``differing``,
    nulls equal). Both are computed once."""
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = None
    for c in cols:
        m = ca[c].eqNullSafe(cb[c])
        cond = m if cond is None else cond & m
    joined = ca.join(cb, cond, "full_outer")
    return joined.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).alias("rows_a"),
        F.coalesce(F.sum("_nb"), F.lit(0)).alias("rows_b"),
        F.count_if(~F.col("_na").eqNullSafe(F.col("_nb"))).alias("differing"),
    )


def format_parity_check(spark: SparkSession, drive_days: DataFrame, out_root: str) -> DataFrame:
    """Builds CSV and Parquet copies of the canonical table, runs the
    reports on each copy and compares the results as multisets."""
    ingest_drive_days(spark, drive_days, out_root)
    copies = [load_copy(spark, out_root, fmt) for fmt in ("csv", "parquet")]
    failures = [kept_failures(rows) for rows in copies]
    out = []
    try:
        for name, build in PARITY_REPORTS.items():
            a, b = (build(rows) for rows in (failures if name in FAILURE_REPORTS else copies))
            found = _multiset_diff(a, b).first()
            out.append((name, found["rows_a"], found["rows_b"], found["differing"] == 0))
    finally:
        for rows in failures:
            rows.unpersist()
    return spark.createDataFrame(
        out, "report string, rows_csv bigint, rows_parquet bigint, equal boolean"
    )
