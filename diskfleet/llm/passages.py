"""Removes passages that an earlier document has already.

A long repeated window holds repeated windows of half its length, so only texts
that share a short window are compared at the full one. Of the short windows
inside every full window, the one with the smallest hash is its anchor. Equal
windows have equal anchors wherever they stand, so windows are grouped by
anchor, and full windows are compared within each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.llm.common import hashed_words, spans_hash

WINDOW = 50
#: Passages a task remembers, so that it sends a popular one only once.
MAX_REMEMBERED = 400_000

_RUNS = pa.schema(
    [("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("hashes", pa.binary())]
)
_RUNS_DDL = "anchor long, doc long, start int, windows int, hashes binary"


def _runs(docs: np.ndarray, bounds: np.ndarray, words: np.ndarray, window: int):
    """Runs of neighbouring windows with one anchor: anchor, document, first
    word, number of windows, hash of all windows, place of the first hash."""
    half = (window + 1) // 2
    at = np.arange(max(0, len(words) - window + 1))
    full = spans_hash(words, at, at + window)
    short_at = np.arange(max(0, len(words) - half + 1))
    short = spans_hash(words, short_at, short_at + half)
    # Windows that stay within one document.
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(owner[at] == owner[at + window - 1]) if len(at) else at
    if not len(inside):
        return None
    anchor_at = np.lib.stride_tricks.sliding_window_view(short, window - half + 1).argmin(axis=1)[inside] + inside
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(inside)))
    start = inside[first]
    return short[anchor_at[first]], docs[owner[start]], start - bounds[owner[start]], count, spans_hash(full, start, start + count), start, full


def _windows_by_anchor(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows for the comparison; a run seen before, in a smaller document, has
    no hashes: all its windows are repeated already."""
    remembered: dict[int, int] = {}
    for batch in batches:
        docs = batch.column(0).to_numpy(zero_copy_only=False)
        for first, bounds, words in hashed_words(batch.column(1)):
            found = _runs(docs[first:], bounds, words, window)
            if found is None:
                continue
            anchor, doc, start, count, run, place, full = found
            hashes = []
            for r, d, p, n in zip(run.tolist(), doc.tolist(), place.tolist(), count.tolist()):
                seen = remembered.get(r)
                if seen is not None and seen < d:
                    hashes.append(None)
                    continue
                remembered[r] = d
                hashes.append(full[p : p + n].tobytes())
            if len(remembered) > MAX_REMEMBERED:
                remembered.clear()
            columns = [anchor.view(np.int64), doc, start.astype(np.int32), count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(hashes, pa.binary())], schema=_RUNS)


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of words, from rows sorted by anchor and document.

    Only the different windows of the current anchor stay in memory."""
    held = (None, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))  # anchor, hashes, first documents
    for batch in batches:
        anchor, doc, start, count = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        known = batch.column(4).is_null().to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(x for x in batch.column(4).to_pylist() if x is not None), dtype=np.uint64)
        out = [(doc[known], start[known], start[known] + count[known] + window - 1)]
        rows = np.repeat(np.flatnonzero(~known), count[~known])
        within = np.arange(len(rows)) - np.repeat(np.cumsum(count[~known]) - count[~known], count[~known])
        group, hashes, docs, places = anchor[rows], data, doc[rows], start[rows] + within
        kept = 0
        if held[0] is not None and len(group) and group[0] == held[0]:
            kept = len(held[1])
            group = np.concatenate((np.full(kept, held[0]), group))
            hashes, docs = np.concatenate((held[1], hashes)), np.concatenate((held[2], docs))
            places = np.concatenate((np.full(kept, -1), places))
        if len(group):
            order = np.lexsort((docs, hashes, group))
            g, h, d = group[order], hashes[order], docs[order]
            new = np.ones(len(g), dtype=bool)
            new[1:] = (g[1:] != g[:-1]) | (h[1:] != h[:-1])
            earliest = d[np.flatnonzero(new)][np.cumsum(new) - 1]
            repeated = np.sort(order[(d > earliest) & (order >= kept)])
            out.append((docs[repeated], places[repeated], places[repeated] + window))
            last = new & (g == group[-1])
            held = (group[-1], h[last], d[last])
        docs, starts, stops = (np.concatenate(x) for x in zip(*out))
        if len(docs):
            # Neighbouring windows become one stretch.
            order = np.lexsort((starts, docs))
            docs, starts, stops = docs[order], starts[order], stops[order]
            new = np.ones(len(docs), dtype=bool)
            new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > np.maximum.accumulate(stops + 0)[:-1]) | (stops[:-1] < starts[1:])
            at = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict(
                {"doc": docs[at], "start": starts[at].astype(np.int32), "stop": np.maximum.reduceat(stops, at).astype(np.int32)}
            )


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Stretches of words (``start`` to ``stop``, from 0, end exclusive) that
    lie in windows which also start in a document with a smaller key.

    Stretches of one document (``doc``) may overlap. Keys are integers.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    runs = rows.mapInArrow(lambda batches: _windows_by_anchor(batches, window), _RUNS_DDL)
    # Runs without hashes are settled; they go anywhere, so a popular passage
    # sends one row of every task to the comparison and not one of every copy.
    group = F.when(F.col("hashes").isNull(), F.xxhash64("doc", "start")).otherwise(F.col("anchor"))
    grouped = runs.withColumn("_group", group).repartition("_group").drop("_group").sortWithinPartitions("anchor", "doc")
    return grouped.mapInArrow(lambda batches: _repeated(batches, window), "doc long, start int, stop int")


def remove_repeated(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Texts without the words of :func:`repeated_passages`: key, ``n_words``,
    ``n_removed`` and ``kept`` (the other words, joined by single spaces).

    Null texts have no words. Documents with equal or null keys keep their
    passages unless a smaller key has them. Other columns are dropped.
    """
    found = repeated_passages(documents, key, text, window)
    stretches = found.groupBy("doc").agg(F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"))
    joined = documents.select(key, text).join(stretches, F.col(key) == F.col("doc"), "left")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, body, starts, stops in frame.itertuples(index=False, name=None):
                words = (body or "").encode().split()
                total = len(words)
                if starts is not None:
                    edges = np.zeros(total + 1, dtype=np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, stops, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:total]) == 0)]
                rows.append((doc, total, total - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=[key, "n_words", "n_removed", "kept"])

    kind = documents.schema[key].dataType.simpleString()
    return joined.select(key, text, "_starts", "_stops").mapInPandas(cut, f"`{key}` {kind}, n_words long, n_removed long, kept string")
