"""Streaming sources: folders that receive Parquet files as data lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream over the Parquet files landing anywhere below ``folder``,
    oldest first, at most ``max_files_per_trigger`` files per micro-batch.
    A file is never split across micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )
