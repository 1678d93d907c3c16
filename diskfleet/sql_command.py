"""The SQL report job as a command that can be submitted to a cluster::

    spark-submit --py-files diskfleet.zip diskfleet/sql_command.py INPUT OUTPUT [REPORT ...]
    python -m diskfleet.sql_command INPUT OUTPUT sql_top_models

INPUT is the Parquet landing feed. It is registered as two views, as landed and
with its unions unwrapped; the reports are SQL over the second.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.plans.sql_reports import LANDED_REPORTS, register_wrapped, run_landed_report
from diskfleet.sources.schema import REPORT_SCHEMAS, struct_type
from diskfleet.sources.sinks import read_csv, write_csv

COLUMNS = [
    ("date_of_failure", "string"), ("vault_id", "bigint"), ("model", "string"), ("failures_count", "bigint"), ("list_of_models", "string"),
]


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Writes the named SQL reports, or all, as CSV folders below the output
    root, and returns what they hold: ``report`` and its columns, null where a
    report lacks one. Unknown reports end the command before it writes."""
    parser = argparse.ArgumentParser(prog="diskfleet.sql_command", description="Writes SQL failure reports of the landing feed as CSV folders.")
    parser.add_argument("input", help="path of the Parquet landing feed")
    parser.add_argument("output", help="folder that gets one folder per report")
    parser.add_argument("reports", nargs="*", metavar="report", help=f"any of {', '.join(LANDED_REPORTS)}; default: all")
    given = parser.parse_args(arguments)
    unknown = sorted(set(given.reports) - set(LANDED_REPORTS))
    if unknown:
        parser.error(f"unknown report(s): {', '.join(unknown)}")
    spark = spark or SparkSession.builder.appName("diskfleet SQL reports").getOrCreate()
    register_wrapped(spark, spark.read.parquet(given.input))
    found = None
    for name in given.reports or LANDED_REPORTS:
        write_csv(run_landed_report(spark, name), f"{given.output}/{name}")
        schema = struct_type(REPORT_SCHEMAS[name.removeprefix("sql_")])
        rows = read_csv(spark, f"{given.output}/{name}", schema)
        columns = [(F.col(c) if c in schema.names else F.lit(None).cast(t)).alias(c) for c, t in COLUMNS]
        rows = rows.select(F.lit(name).alias("report"), *columns)
        found = rows if found is None else found.unionByName(rows)
    return found


if __name__ == "__main__":
    main().show(truncate=False)
