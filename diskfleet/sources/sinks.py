"""Where results go: CSV report folders, versioned tables, keyed publishing.

Output locations derive from the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for job state, so every executor can reach
them. A local session without one gets a fresh temporary folder (local
mode only; a cluster session without the setting is an error).
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.errors import AnalysisException

from diskfleet.sources.schema import struct_type


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="diskfleet-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused or removed."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/diskfleet/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def one_line(text: Column | str) -> Column:
    """Writes line breaks as ``%0A`` and ``%0D``, so that a text stays on one
    line of a CSV file and files can be split. Other text is unchanged, but
    for such codes themselves, whose ``%`` becomes ``%25``."""
    marked = F.regexp_replace(text, "%(?=0A|0D|25)", "%25")
    return F.replace(F.replace(marked, F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D"))


def with_line_breaks(text: Column | str) -> Column:
    """Undoes :func:`one_line`."""
    text = F.col(text) if isinstance(text, str) else text
    for code, character in (("%0A", "\n"), ("%0D", "\r"), ("%25", "%")):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Applies ``change`` to all text columns."""
    return df.select(*[
        change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with CSV part files that carry a header row.

    Text is not trimmed and keeps its line breaks (see :func:`one_line`), so
    a CSV copy reads back to the same values.
    """
    (
        _texts(df, one_line).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


# Spark writes null as an empty field and an empty string as "". Reading
# with a null marker that never occurs in text keeps the two apart: an
# empty field still reads as null, "" reads as an empty string.
UNUSED_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a CSV folder written by :func:`write_csv` (all text, or typed)."""
    reader = (
        spark.read.option("header", True)
        .option("nullValue", UNUSED_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return _texts(reader.csv(path), with_line_breaks)


# ---------------------------------------------------------------------------
# Keyed serving tables.
#
# A table is a folder of complete versions ``v=<n>`` plus a ``_versions``
# log. A publish writes the whole new version first and appends its number
# to the log only afterwards, so readers, who take the highest logged
# version, never see a half-written table. One writer per table is assumed.
# ---------------------------------------------------------------------------


def _log_path(table_path: str) -> str:
    return f"{table_path}/_versions"


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """The highest logged version of a serving table, or None."""
    try:
        row = spark.read.parquet(_log_path(table_path)).agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing has been published yet
    return None if row is None else row[0]


def read_published(
    spark: SparkSession, table_path: str, schema: StructType | list[tuple[str, str]]
) -> DataFrame:
    """The latest complete version of a serving table (empty if none)."""
    st = schema if isinstance(schema, StructType) else struct_type(schema)
    version = current_version(spark, table_path)
    if version is None:
        return spark.createDataFrame([], st)
    return spark.read.schema(st).parquet(f"{table_path}/v={version}")


def _null_safe_match(left: DataFrame, right: DataFrame, key: list[str]):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def assert_unique_keys(batch: DataFrame, key: list[str]) -> None:
    """Raises when the batch holds some key twice (nulls compare equal)."""
    dup = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"batch holds key {tuple(dup[0][k] for k in key)} more than once")


def publish(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    key: list[str],
    schema: StructType | list[tuple[str, str]],
    mode: str = "upsert",
    unique_by_construction: bool = False,
) -> int:
    """Merges ``batch`` into a keyed serving table; returns the new version.

    ``upsert`` replaces stored rows whose key is in the batch (keys match
    null-safely) and keeps the others; ``replace`` keeps only the batch.
    A batch holding a key twice is rejected: the error is raised before the
    new version is logged, so readers never see it. The check is skipped for
    a batch that is ``unique_by_construction`` (grouped by its key).
    """
    if mode not in ("upsert", "replace"):
        raise ValueError(f"unknown publish mode {mode!r}")
    st = schema if isinstance(schema, StructType) else struct_type(schema)
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
    version = current_version(spark, table_path)
    new_version = 1 if version is None else version + 1
    staged = f"{table_path}/v={new_version}"
    if mode == "upsert" and version is not None:
        # The batch is staged first, so the merge reads it once from storage.
        typed.write.mode("overwrite").parquet(f"{table_path}/incoming/v={new_version}")
        incoming = spark.read.schema(st).parquet(f"{table_path}/incoming/v={new_version}")
        if not unique_by_construction:
            assert_unique_keys(incoming, key)
        stored = read_published(spark, table_path, st)
        kept = stored.join(incoming, _null_safe_match(stored, incoming, key), "left_anti")
        kept.unionByName(incoming).write.mode("overwrite").parquet(staged)
    else:
        typed.write.mode("overwrite").parquet(staged)
        # Checked on the written copy, so the batch is computed only once; an
        # unlogged version is never seen by readers.
        if not unique_by_construction:
            assert_unique_keys(spark.read.schema(st).parquet(staged), key)
    spark.createDataFrame(
        [(new_version,)], "version int"
    ).write.mode("append").parquet(_log_path(table_path))
    return new_version
