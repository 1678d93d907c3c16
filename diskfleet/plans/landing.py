"""Landing feeds: load the CSV and wrapped feeds, merge them with the
drive-day table, and compare what the feeds resend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions import parse_day
from diskfleet.operators import latest_per_key
from diskfleet.sources.csv_feed import parse_csv_lines
from diskfleet.sources.schema import CANONICAL_COLUMNS, canonical_schema
from diskfleet.sources.sinks import current_version, publish, read_published
from diskfleet.sources.wrapped import unwrap_unions

# On equal arrival times the CSV feed wins over the wrapped feed, which wins
# over the drive-day table.
SOURCE_PRIORITY = {"csv": 3, "wrapped": 2, "table": 1}

MERGED_COLUMNS = CANONICAL_COLUMNS[1:2] + CANONICAL_COLUMNS[:1] + CANONICAL_COLUMNS[2:]
MERGED_KEY = ["serial_number", "day"]


def load_wrapped_feed(wrapped: DataFrame) -> DataFrame:
    """The wrapped feed as canonical typed rows, one per input row."""
    flat = unwrap_unions(wrapped)
    return flat.select(
        parse_day("date").alias("day"),
        *[F.col(c) for c in CANONICAL_COLUMNS[1:]],
        "landed_at",
    )


def load_csv_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of the CSV landing feed."""
    return parse_csv_lines(lines)


def _priority(source: str):
    return F.lit(SOURCE_PRIORITY[source])


def landing_candidates_from(feed: str, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Typed candidate rows of one source with arrival time and source name,
    and, for the CSV feed, its malformed lines.

    ``feed`` is ``table`` (drive-day rows), ``csv`` (raw landed lines) or
    ``wrapped`` (the union-shaped feed).
    """
    if feed == "table":
        rows = df.select(
            parse_day("date").alias("day"),
            *CANONICAL_COLUMNS[1:],
            F.col("received_at").alias("arrival_at"),
        )
        bad = None
    elif feed == "csv":
        typed, bad = parse_csv_lines(df, validate=False)
        rows = typed.select(*CANONICAL_COLUMNS, F.col("landed_at").alias("arrival_at"))
    elif feed == "wrapped":
        rows = load_wrapped_feed(df).select(
            *CANONICAL_COLUMNS, F.col("landed_at").alias("arrival_at")
        )
        bad = None
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return rows.withColumn("source", F.lit(feed)), bad


def landing_candidates(
    drive_days: DataFrame, lines: DataFrame, wrapped: DataFrame
) -> DataFrame:
    """Typed rows of all three sources with arrival time and source name."""
    table, _ = landing_candidates_from("table", drive_days)
    csv_part, _ = landing_candidates_from("csv", lines)
    wrapped_part, _ = landing_candidates_from("wrapped", wrapped)
    return table.unionByName(csv_part).unionByName(wrapped_part)


def arrival_order() -> list[str | Column]:
    """What decides between candidates of one disk-day: latest arrival, then
    source priority."""
    prio = (
        F.when(F.col("source") == "csv", _priority("csv"))
        .when(F.col("source") == "wrapped", _priority("wrapped"))
        .otherwise(_priority("table"))
    )
    return ["arrival_at", prio]


MERGED_PAYLOAD = [c for c in MERGED_COLUMNS if c not in MERGED_KEY] + ["arrival_at", "source"]


def valid_candidates(candidates: DataFrame) -> DataFrame:
    """Candidate rows with a day and a serial number."""
    return candidates.where(F.col("day").isNotNull() & F.col("serial_number").isNotNull())


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per (serial_number, day): latest arrival, then source
    priority; rows still tied are copies."""
    return latest_per_key(
        valid_candidates(candidates), MERGED_KEY, arrival_order(), payload=MERGED_PAYLOAD
    ).select(*MERGED_COLUMNS, "arrival_at", "source")


def quarantined_candidates(candidates: DataFrame) -> DataFrame:
    """Candidate rows without a valid day or a serial number."""
    return candidates.where(F.col("day").isNull() | F.col("serial_number").isNull())


def ingest_landing(
    spark: SparkSession,
    drive_days: DataFrame,
    lines: DataFrame,
    wrapped: DataFrame,
    table_root: str,
) -> DataFrame:
    """Merges the feeds and writes the result as a new complete version of
    the keyed table; invalid candidates and malformed lines are written to
    quarantine folders of that version. Returns the published table.

    A stopped run leaves no logged version behind, so readers keep seeing
    the previous complete table and a rerun starts clean.
    """
    version = (current_version(spark, f"{table_root}/drive_days") or 0) + 1
    # Typed and flagged once, for the merge and the quarantine.
    staged = f"{table_root}/candidates/v={version}"
    candidates = landing_candidates(drive_days, lines, wrapped)
    candidates.write.mode("overwrite").parquet(staged)
    candidates = spark.read.schema(candidates.schema).parquet(staged)
    schema = merged_schema()
    # The quarantine comes first, so a live version always has one.
    _, bad_lines = parse_csv_lines(lines, validate=False)
    quarantined_candidates(candidates).write.mode("overwrite").parquet(
        f"{table_root}/quarantine/v={version}/rows"
    )
    bad_lines.write.mode("overwrite").parquet(f"{table_root}/quarantine/v={version}/lines")
    publish(
        spark, f"{table_root}/drive_days", merge_latest(candidates), MERGED_KEY, schema, mode="replace",
        unique_by_construction=True,
    )
    return read_published(spark, f"{table_root}/drive_days", schema)


def merged_schema() -> list[tuple[str, str]]:
    """Columns and types of the merged drive-day table."""
    types = {f.name: f.dataType.simpleString() for f in canonical_schema("arrival_at").fields}
    return [(c, types[c]) for c in MERGED_COLUMNS] + [
        ("arrival_at", "timestamp_ntz"),
        ("source", "string"),
    ]


OVERLAP_COLUMNS = ["model", "failure", "vault_id", "s9_power_on_hours"]


def landing_overlap_diff(drive_days: DataFrame, wrapped: DataFrame) -> DataFrame:
    """For disk-days present in both the table and the wrapped feed (each
    side reduced to its latest arrival), how many differ per column."""
    left = drive_days.select(
        "serial_number", parse_day("date").alias("day"), *OVERLAP_COLUMNS,
        F.col("received_at").alias("arrival"),
    )
    right = load_wrapped_feed(wrapped).select(
        "serial_number", "day", *OVERLAP_COLUMNS, F.col("landed_at").alias("arrival")
    )

    def latest(side: DataFrame, tag: str) -> DataFrame:
        dated = side.where(F.col("day").isNotNull())
        picked = latest_per_key(dated, MERGED_KEY, ["arrival"], payload=OVERLAP_COLUMNS)
        return picked.select(*MERGED_KEY, *[F.col(c).alias(f"{c}_{tag}") for c in OVERLAP_COLUMNS])

    both = latest(left, "t").join(latest(right, "w"), MERGED_KEY)
    aggs = [F.count(F.lit(1)).alias("common_keys")]
    for c in OVERLAP_COLUMNS:
        aggs.append(F.count_if(~F.col(f"{c}_t").eqNullSafe(F.col(f"{c}_w"))).alias(f"{c}__diff"))
    wide = both.agg(*aggs)
    stack = ", ".join(f"'{c}', common_keys, `{c}__diff`" for c in OVERLAP_COLUMNS)
    return wide.selectExpr(
        f"stack({len(OVERLAP_COLUMNS)}, {stack}) AS (column, common_keys, differing)"
    )
