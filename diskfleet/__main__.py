"""The report job as a command that can be submitted to a cluster::

    spark-submit --py-files diskfleet.zip diskfleet/__main__.py csv INPUT OUTPUT [REPORT ...]
    python -m diskfleet parquet INPUT OUTPUT top_models
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from diskfleet.plans.pipeline import REPORT_NAMES, run_reports
from diskfleet.sources.tables import SUPPORTED_FORMATS


def main(arguments: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Writes the named reports, or all, below the output root; returns their
    row counts. Unknown formats and reports end the command before it writes."""
    parser = argparse.ArgumentParser(prog="diskfleet", description="Writes disk failure reports as CSV folders.")
    parser.add_argument("format", type=str.lower, choices=SUPPORTED_FORMATS)
    parser.add_argument("input", help="path of the daily disk observations")
    parser.add_argument("output", help="folder that gets one folder per report")
    parser.add_argument("reports", nargs="*", metavar="report", help=f"any of {', '.join(REPORT_NAMES)}; default: all")
    given = parser.parse_args(arguments)
    unknown = sorted(set(given.reports) - set(REPORT_NAMES))
    if unknown:
        parser.error(f"unknown report(s): {', '.join(unknown)}")
    spark = spark or SparkSession.builder.appName("diskfleet reports").getOrCreate()
    return run_reports(spark, given.input, given.format, given.output, given.reports or None)


if __name__ == "__main__":
    main().show(truncate=False)
