"""Packing token sequences: best two fit.

Documents become pieces of at most one sequence. How pieces combine depends
only on their lengths, so the plan is made from the count of each length, a
table no larger than the sequence: fill a sequence greedily, then replace its
smallest piece by two others that fill the gap more tightly, and repeat the
pattern while its lengths last. Pieces then find their places by their rank
among those of the same length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.llm.common import TEXT_ROWS, stored

CAPACITY = 4096
#: Token id that ends every document.
END = 1
#: Pieces ranked together by one task.
BUCKET_ROWS = 200_000
#: Words whose tokens a worker remembers.
MAX_CACHED_WORDS = 600_000


#: Marks that may end a word; the tokenizer parts them from letters.
MARKS = b".,;:!?#*$%&|<>()"


class WordTokens(dict):
    """Token ids (32-bit little-endian) of a word. The tokenizer ignores case
    and joins no tokens across white space or between letters and marks, so
    each different core of a word is encoded once. Only its own tokens, such as
    the end of a text, hold marks and depend on case: words with them stay whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        own = [re.escape(token.content.lower().encode()) for token in tokenizer.get_added_tokens_decoder().values()]
        self.has_own = re.compile(b"|".join(own) or b"(?!)").search

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        lower = word.lower()
        core = lower.rstrip(MARKS)
        if self.has_own(lower):
            ids = self._encoded(word)
        elif core != lower and core[-1:].isalpha():
            ids = self[core] + self[lower[len(core) :]]
        elif lower != word:
            ids = self[lower]
        elif word.isalpha():  # plain letters need no normalising and splitting
            ids = array("I", [token.id for token in self.merge(word.decode())]).tobytes()
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        return array("I", self.encode(word.decode(), add_special_tokens=False).ids).tobytes()


def token_pieces(documents: DataFrame, tokenizer: str, key: str, text: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: key, ``piece``, ``start``, ``length`` and the
    checksum of their ids. A null text is an end token alone."""

    # Arrow alone: the words take much of a worker's memory, pandas would add to it.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(tokenizer), array("I", [END]).tobytes()
        for batch in batches:
            rows = []
            for doc, body in enumerate(batch.column(1)):
                ids = b"".join(map(tokens.__getitem__, (body.as_py() or "").encode().split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            docs, pieces, *others = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(docs)), pa.array(pieces.astype(np.int32)), *map(pa.array, others)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "piece", "start", "length", "ids_crc32"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths of the pieces in each), from the count of
    every length. Each pattern uses up a length, so there are few."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    sizes = np.arange(capacity + 1)
    plan = []
    while left.any():
        taken: list[int] = []
        gap = capacity
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            taken.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= taken[-1]
        if gap and len(taken) > 1:
            room = gap + taken[-1]
            largest = np.maximum.accumulate(np.where(left > 0, sizes, 0))
            first = np.flatnonzero(left[: room + 1])
            second = largest[room - first]
            lone = (second == first) & (left[first] < 2)
            second[lone] = largest[first[lone] - 1]
            both = np.where(second > 0, first + second, 0)
            if both.size and both.max() > taken[-1]:
                best = both.argmax()
                left[taken.pop()] += 1
                taken += sorted((int(first[best]), int(second[best])), reverse=True)
                left[taken[-1]] -= 1
                left[taken[-2]] -= 1
        uses = Counter(taken)
        more = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= more * k
        plan.append((more + 1, taken))
    return plan


def _slots(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, pieces per sequence, first sequence, offset)."""
    slots: dict[int, list] = {}
    ranks: Counter = Counter()
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length, uses in Counter(lengths).items():
            slots.setdefault(length, []).append((ranks[length], uses, sequence, offset))
            ranks[length] += times * uses
            offset += uses * length
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Equal rows get places of their own. An empty table stays empty.
    """
    by_length = pieces.groupBy("length").count().collect()  # at most one row per length
    counts = {r["length"]: r["count"] for r in by_length}
    slots = _slots(plan_sequences(counts, capacity))
    buckets = -(-sum(counts.values()) // BUCKET_ROWS) or 1
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64(key, "piece"), F.lit(buckets)))
    if buckets == 1:
        before = F.lit(0)
    else:
        earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        sizes = spread.groupBy("length", "_bucket").count()
        sizes = sizes.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
        spread = spread.join(sizes, ["length", "_bucket"])
        before = F.col("_before")
    within = Window.partitionBy("length", "_bucket").orderBy(key, "piece")
    ranked = spread.withColumn("_rank", F.row_number().over(within) - 1 + before)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(lengths)), dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if rows.size:
                n, r = int(lengths[rows[0]]), ranks[rows]
                table = slots[n]
                first, uses, sequence, offset = table[np.searchsorted(table[:, 0], r, "right") - 1].T
                out[:, rows] = sequence + (r - first) // uses, offset + (r - first) % uses * n
        return pa.StructArray.from_arrays([pa.array(column) for column in out], names=["sequence_id", "offset"])

    placed = ranked.withColumn("_place", place("length", F.col("_rank").cast("long")))
    return placed.select(*[f"`{c}`" for c in pieces.columns], "_place.sequence_id", "_place.offset")


def pack_documents(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenizes whole documents and packs them into few sequences.

    ``tokenizer`` is the path of a tokenizer file that splits at white space,
    the same on every worker. Only documents longer than a sequence are cut.
    """
    return pack(stored(token_pieces(documents, tokenizer, key, text, capacity), "pieces", TEXT_ROWS), key, capacity)
