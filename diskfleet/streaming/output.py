"""Runs streaming queries over the available input and keeps what each
micro-batch writes.

A micro-batch writes its rows into a folder named by its number. Spark repeats
an interrupted micro-batch with the same rows and number, so the repeat
replaces the folder and no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchOutput:
    """Rows written under a job folder, one subfolder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, batch_id: int, rows: DataFrame) -> None:
        """Writes (or, for a repeated micro-batch, replaces) its rows."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """All rows written under ``name`` with their ``batch``; empty before
        the first micro-batch."""
        plain = StructType([StructField(f.name, f.dataType) for f in schema.fields] + [StructField("batch", LongType())])
        try:
            return self.spark.read.schema(plain).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], plain)


def run_to_completion(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Runs ``handler`` on every micro-batch of the available input and
    waits until the input is drained. The checkpoint records source
    progress, so a restart resumes after the last finished batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_groups(
    stream: DataFrame,
    group: Callable[[DataFrame], DataFrame],
    output: BatchOutput,
    then: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Groups every micro-batch of the available input with ``group`` and
    returns what all of them wrote, one row per group and micro-batch.

    Readers add up a group's rows. No group is kept in memory or written again,
    so a micro-batch costs what its own rows cost. ``then`` gets the groups of a
    micro-batch, once they are written, to write what it makes final.
    """
    schema = group(stream).schema

    def keep(rows: DataFrame, batch_id: int) -> None:
        output.write("groups", batch_id, group(rows))
        if then is not None:
            then(output.read("groups", schema).where(F.col("batch") == batch_id), batch_id)

    run_to_completion(stream, keep, f"{output.root}/checkpoint")
    return output.read("groups", schema)
