"""Trends from stored daily summaries, so that dashboards don't read the rows.

A summary holds, for one model and day, a sketch of the disks that reported, a
sketch of their power-on hours and the number of readings. Summaries of several
days merge into one, so any span is answered from them alone. They are stored
by day: new or late rows change only the summaries of their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from diskfleet.plans.rates import MAX_VALID_HOURS
from diskfleet.sources.commits import Commit, Part, read_commit, read_parts, write_commit, write_parts
from diskfleet.sources.tables import with_day

TABLE = "model_days"
#: Accuracy of the sketches: disks within about 1.6 %, ranks of hours within
#: about 0.5 % (standard and 99 % error).
LOG_DISK_BUCKETS = 12
HOURS_K = 600
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

SUMMARY = StructType([
    StructField("model", StringType()), StructField("day", DateType()),
    StructField("disks", BinaryType()), StructField("hours", BinaryType()), StructField("n", LongType()),
])


def daily_summaries(df: DataFrame) -> DataFrame:
    """One mergeable summary per model, as stored, and day."""
    hours = F.when(F.col("s9_power_on_hours").between(0, MAX_VALID_HOURS), F.col("s9_power_on_hours"))
    rows = with_day(df).where(F.col("day").isNotNull() & F.col("model").isNotNull()).withColumn("_hours", hours)
    return rows.groupBy("model", "day").agg(
        F.hll_sketch_agg("serial_number", LOG_DISK_BUCKETS).alias("disks"),
        F.kll_sketch_agg_double("_hours", HOURS_K).alias("hours"), F.count("_hours").alias("n"),
    )


def merged_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary for all summaries that share ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.hll_union_agg("disks").alias("disks"), F.kll_merge_agg_double("hours", HOURS_K).alias("hours"), F.sum("n").alias("n")
    )


def add_to_summaries(spark: SparkSession, root: str, rows: DataFrame) -> Commit:
    """Adds rows, each once, to the stored summaries of their days."""
    current = read_commit(spark, root)
    stored, version = current.of(TABLE), current.version + 1
    daily_summaries(rows).write.mode("overwrite").parquet(f"{root}/{TABLE}_new/v={version}")  # read twice
    new = spark.read.schema(SUMMARY).parquet(f"{root}/{TABLE}_new/v={version}")
    counts = {str(r["day"]): r["count"] for r in new.groupBy("day").count().collect()}
    if not counts:
        return current
    before = read_parts(spark, root, [stored[d] for d in counts if d in stored], SUMMARY)
    write_parts(merged_summaries(before.unionByName(new), "model", "day"), root, TABLE, version, by="day")
    parts = stored | {day: Part(TABLE, day, version, n) for day, n in counts.items()}
    return write_commit(spark, root, Commit(version, tuple(parts.values())))


def weekly_model_trends(spark: SparkSession, root: str) -> DataFrame:
    """Disks and quartiles of power-on hours per model and week (from Monday),
    from the stored summaries alone."""
    days = read_parts(spark, root, read_commit(spark, root).of(TABLE).values(), SUMMARY)
    weeks = merged_summaries(days.withColumn("week_start", F.to_date(F.date_trunc("week", "day"))), "model", "week_start")
    return weeks.select(
        "model", "week_start", F.hll_sketch_estimate("disks").alias("disks_approx"), "n",
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(p))).alias(name) for name, p in QUARTILES.items()],
    )
