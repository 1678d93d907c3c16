"""Data quality: de-duplication, validation with quarantine, quality
counts, model-name normalisation and unknown models or vaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.functions import canonical_model, day_start
from diskfleet.operators import broadcast_if_small, failed, latest_arrival
from diskfleet.plans.rates import MAX_BROADCAST_LOOKUP, MAX_VALID_HOURS
from diskfleet.sources.tables import with_day

# Rows received this long after the start of their day count as late.
LATE_AFTER_HOURS = 48

DEDUP_COLUMNS = [
    "serial_number",
    "day",
    "model",
    "capacity_bytes",
    "failure",
    "vault_id",
    "s9_power_on_hours",
    "s5_reallocated_sectors",
    "s187_reported_uncorrect",
    "s194_temperature_celsius",
    "s197_pending_sectors",
    "received_at",
]


def dedup_drive_days(df: DataFrame, arrival: str = "received_at") -> DataFrame:
    """One row per (serial_number, day): the most recently received version.

    Rows with no valid day are dropped. Running it on its own output
    changes nothing.
    """
    dated = with_day(df).where(F.col("day").isNotNull())
    payload = [c for c in DEDUP_COLUMNS if c not in ("serial_number", "day")]
    return latest_arrival(dated, ["serial_number", "day"], arrival, payload).select(
        *DEDUP_COLUMNS
    )


def _violations() -> list:
    """Validation checks with their names, in reporting order."""
    hours = F.col("s9_power_on_hours")
    return [
        ("date", F.col("day").isNull()),
        ("failure", F.col("failure").isNull() | ~F.col("failure").isin(0, 1)),
        ("vault_id", F.col("vault_id").isNull()),
        ("model", F.col("model").isNull() | ~F.col("model").rlike(r"\S")),
        ("hours", (hours < 0) | (hours > MAX_VALID_HOURS)),
    ]


def with_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the checks a row fails, in order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _violations()]
    return with_day(df).withColumn(
        "reasons", F.filter(F.array(*flags), lambda x: x.isNotNull())
    )


def split_invalid_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reasons); every input row
    lands in exactly one of the two."""
    checked = with_reasons(df)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.where(F.size("reasons") > 0).select(
        "date",
        "serial_number",
        "model",
        "failure",
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "s9_power_on_hours",
        "received_at",
        "reasons",
    )
    return clean, quarantine


def data_quality_report(df: DataFrame) -> DataFrame:
    """Counts of null, malformed, repeated, conflicting and late rows.

    One shuffle groups identical rows with their number of copies; a second,
    smaller one counts versions per disk-day and sums the row checks
    weighted by copies; a global sum finishes. The input is read once.
    """
    typed = with_day(df)
    columns = list(df.columns)
    distinct_rows = typed.groupBy(*columns, "day").agg(F.count(F.lit(1)).alias("copies"))
    hours = F.col("s9_power_on_hours")
    late = F.col("day").isNotNull() & (
        F.col("received_at") >= day_start("day") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    )

    def rows_where(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("copies")).otherwise(0))

    checks = {
        "null_date": F.col("date").isNull(),
        "bad_date": F.col("date").isNotNull() & F.col("day").isNull(),
        "null_failure": F.col("failure").isNull(),
        "bad_failure": F.col("failure").isNotNull() & ~F.col("failure").isin(0, 1),
        "null_vault_id": F.col("vault_id").isNull(),
        "null_model": F.col("model").isNull(),
        "null_hours": hours.isNull(),
        "bad_hours": (hours < 0) | (hours > MAX_VALID_HOURS),
        "unknown_capacity": F.col("capacity_bytes") == -1,
        "late_rows": late,
    }
    # Per disk-day: its distinct versions and, weighted by copies, its rows
    # and check counts; the final sums run over these partial results. A
    # dated disk-day with two or more versions is a conflict.
    per_key = distinct_rows.groupBy("serial_number", "day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        *[rows_where(cond).alias(n) for n, cond in checks.items()],
    )
    one = per_key.agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        *[F.sum(n).alias(n) for n in checks],
        F.count_if(F.col("day").isNotNull() & (F.col("versions") >= 2)).alias(
            "conflicting_disk_days"
        ),
    )
    names = [
        "rows", "exact_repeats", "null_date", "bad_date", "null_failure", "bad_failure",
        "null_vault_id", "null_model", "null_hours", "bad_hours", "unknown_capacity",
        "late_rows", "conflicting_disk_days",
    ]
    stack = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
    return one.selectExpr(f"stack({len(names)}, {stack}) AS (check, count)")


def _catalog_forms(models: DataFrame) -> DataFrame:
    return broadcast_if_small(
        models.select(F.col("model").alias("catalog_model"),
                      canonical_model("model").alias("canonical_model")),
        MAX_BROADCAST_LOOKUP,
    )


def model_name_normalisation(df: DataFrame, models: DataFrame) -> DataFrame:
    """Every raw model string, its canonical form and catalog entry."""
    raw = df.where(F.col("model").isNotNull()).groupBy(F.col("model").alias("raw_model")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    forms = raw.withColumn("canonical_model", canonical_model("raw_model"))
    return forms.join(_catalog_forms(models), "canonical_model", "left").select(
        "raw_model", "canonical_model", "catalog_model", "rows"
    )


def _footprint(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct disks, failed rows, first and last day per ``key``;
    disks are counted from distinct (key, serial) pairs."""
    per_disk = df.groupBy(key, "serial_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(failed()).alias("failed_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return per_disk.groupBy(key).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("disks"),
        F.sum("failed_rows").cast("bigint").alias("failed_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def unknown_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Canonical model forms in telemetry that the catalog lacks."""
    rows = with_day(df).where(F.col("model").isNotNull()).withColumn(
        "canonical_model", canonical_model("model")
    )
    unmatched = rows.join(_catalog_forms(models), "canonical_model", "left_anti")
    return _footprint(unmatched, "canonical_model").select(
        "canonical_model", "rows", "disks", "first_day", "last_day"
    )


def orphan_vault_rows(df: DataFrame, vaults: DataFrame) -> DataFrame:
    """Vault ids in telemetry that the vault register lacks."""
    register = broadcast_if_small(vaults.select("vault_id"), MAX_BROADCAST_LOOKUP)
    rows = with_day(df).where(F.col("vault_id").isNotNull())
    orphans = rows.join(register, "vault_id", "left_anti")
    return _footprint(orphans, "vault_id").select(
        F.col("vault_id").cast("bigint").alias("vault_id"),
        "rows", "disks", "failed_rows", "first_day", "last_day",
    )


def model_row_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct disks and failed rows per model as stored."""
    per_disk = df.groupBy("model", "serial_number").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(failed()).alias("failed_rows")
    )
    return per_disk.groupBy("model").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("disk_count"),
        F.sum("failed_rows").cast("bigint").alias("failed_rows"),
    )
