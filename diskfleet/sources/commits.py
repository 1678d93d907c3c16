"""Several tables behind one commit record.

A table is a set of parts, each a folder of Parquet files that is written once.
A commit lists the current parts of all tables. It is one small file, written
last, so readers see either all changes of a run or none, and never tables of
two runs mixed. A new commit takes over the parts that did not change. What a
stopped run wrote is in no commit; the next run writes over it.

One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "version bigint, table string, part string, written bigint, rows bigint"
#: The part of a table that is always written whole.
WHOLE = "all"


class Part(NamedTuple):
    """A part of a table, the version that wrote it, and its number of rows."""

    table: str
    part: str
    written: int
    rows: int


class Commit(NamedTuple):
    """A version and the parts that belong to it; version 0 has none."""

    version: int
    parts: tuple[Part, ...]

    def of(self, table: str) -> dict[str, Part]:
        """The parts of one table by name."""
        return {p.part: p for p in self.parts if p.table == table}


def read_commit(spark: SparkSession, root: str, version: int | None = None) -> Commit:
    """The latest commit below ``root``, or the one with this number."""
    try:
        records = spark.read.schema(_RECORD).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Commit(0, ())  # nothing has been committed yet
    if version is None:
        version = records.agg(F.max("version")).first()[0] or 0
    rows = records.where(F.col("version") == version).orderBy("table", "part").collect()
    return Commit(version, tuple(Part(*r[1:]) for r in rows))


def write_commit(spark: SparkSession, root: str, commit: Commit) -> Commit:
    """Makes a new version visible. All its parts are written by now."""
    rows = [(commit.version, *part) for part in commit.parts]
    spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return commit


def write_parts(df: DataFrame, root: str, table: str, version: int, by: str | None = None) -> None:
    """Writes new parts of a table: one for each value of the column ``by``,
    which stays in the files, or one for the whole table.

    Rows of a part are brought together, but large parts are spread over
    several tasks and files.
    """
    name = F.lit(WHOLE) if by is None else F.col(by).cast("string")
    parts = df.withColumn("part", name)
    if by is not None:
        parts = parts.hint("rebalance", "part")
    parts.write.mode("overwrite").partitionBy("part").parquet(f"{root}/{table}/v={version}")


def read_parts(spark: SparkSession, root: str, parts: Iterable[Part], schema: StructType) -> DataFrame:
    """The rows of these parts; no other folder is listed or read."""
    paths = [f"{root}/{p.table}/v={p.written}/part={p.part}" for p in parts if p.rows]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
