"""Helpers the corpus operators share: stored intermediate tables, word
patterns and vectorised hashes of the words of many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskfleet.sources.sinks import new_run_folder

#: White space between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[ \t\n\x0B\f\r]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


#: Whole texts that pass between Spark and Python at a time. Each task buffers
#: a few such batches outside the heap, and texts may be long.
TEXT_ROWS = 500
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet below ``spark.checkpoint.dir`` and reads it back.

    Cuts the lineage in a folder all executors share, so a lost executor
    costs only the tasks that were running on it. ``batch_rows`` limits the rows
    that Python functions of ``df`` get at a time.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{name}"
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column | str) -> Column:
    """Lower-cases A to Z only."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text, split at white space; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), lambda w: w != "")


# ---------------------------------------------------------------------------
# Hashes of all words of a batch of texts at once. A word's hash is a
# polynomial in its UTF-8 bytes modulo 2**64, taken from prefix sums, then mixed.
# ---------------------------------------------------------------------------

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text hashed at a time; longer single texts are hashed alone.
CHUNK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept and extended on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of values[start:stop] for each span, independent of its place."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * powers(_BASE_INVERSE, len(values) + 1)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def hashed_words(column: pa.Array, lower: bool = False):
    """Yields (first, bounds, hashes): the word hashes of texts first,
    first + 1, ...; text first + i has hashes[bounds[i]:bounds[i + 1]]."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        edges = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = ~_IS_SPACE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[edges] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        starts = np.flatnonzero(inside & ~before)
        stops = np.flatnonzero(inside & ~after) + 1
        if lower:
            part = _LOWER[part]
        yield first, np.searchsorted(starts, edges), spans_hash(part.astype(np.uint64) + np.uint64(1), starts, stops)
        first = last
