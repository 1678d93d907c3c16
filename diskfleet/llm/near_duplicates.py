"""Near duplicates by an inverted join over MinHash coordinates.

Every different set of word shingles has a signature of minimum hashes. Each
coordinate and its value is a posting list of the documents that have it.
Similar sets agree on many coordinates, so only as many of a document's rarest
lists are read as needed to meet every partner at least once (prefix). Lists
first link their members to one of them; lists whose members are connected
by then are skipped, the others are merged. Pairs that collide often enough are
confirmed on the full sets.

A set also has a short parity sketch: one bit per bucket of shingles, set when
the bucket holds an odd number of them. Two sketches differ in no more bits than
the sets differ in shingles, so pairs whose sketches differ too much are ruled
out for certain while lists are merged, before they become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskfleet.llm.common import TEXT_ROWS, hashed_words, mix, spans_hash, stored
from diskfleet.llm.graph import connected_components
from diskfleet.operators.sizing import broadcast_if_small

SHINGLE = 5
SIMILARITY = 0.8
#: Coordinates of a signature, and how many must agree. Two sets with a
#: similarity of 0.8 agree on fewer once in ten million pairs.
COORDINATES = 24
MIN_MATCHES = 8
MAX_BROADCAST_ROWS = 200_000
#: 64-bit words of a parity sketch.
PARITY_WORDS = 16

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array, shingle: int):
    """Yields (first, bounds, hashes): sorted distinct shingles of each text."""
    for first, bounds, words in hashed_words(column, lower=True):
        count = np.diff(bounds)
        owner = np.repeat(np.arange(len(count)), count)
        starts = np.arange(len(words))
        stops = np.minimum(starts + shingle, bounds[1:][owner])
        # A text with fewer words is one shingle.
        whole = (stops - starts == shingle) | ((count[owner] < shingle) & (starts == bounds[:-1][owner]))
        owner, hashes = owner[whole], spans_hash(words, starts[whole], stops[whole])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, np.searchsorted(owner[new], np.arange(len(count) + 1)), hashes[new]


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, bounds, hashes in _sets(batch.column(1), shingle):
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            sums = np.zeros((2, len(size)), dtype=np.uint64)
            signature = np.zeros((len(size), COORDINATES), dtype=np.uint64)
            parity = np.zeros(len(size) * PARITY_WORDS, dtype=np.uint64)
            place = mix(hashes)
            word = np.repeat(np.arange(len(size)), size) * PARITY_WORDS + (place % np.uint64(PARITY_WORDS)).astype(np.int64)
            np.bitwise_xor.at(parity, word, np.uint64(1) << (place >> np.uint64(58)))
            if len(full):
                at = bounds[full]
                sums[0, full] = np.add.reduceat(mix(hashes + np.uint64(1)), at)
                sums[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), at)
                for i, factor in enumerate(_FACTORS):
                    mixed = hashes * factor
                    mixed ^= mixed >> np.uint64(32)
                    signature[full, i] = np.minimum.reduceat(mixed * factor, at)
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), width).cast(pa.list_(pa.int64()))
                for values, width in ((signature, COORDINATES), (parity, PARITY_WORDS))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(size)),
                    pa.array(size.astype(np.int64)),
                    *[pa.array(s.view(np.int64)) for s in sums],
                    *lists,
                ],
                ["doc", "n_shingles", "sum1", "sum2", "signature", "parity"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, bounds, hashes in _sets(batch.column(1), shingle):
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["doc", "shingles"])


def _may_be_similar(one: str, other: str, similarity: float) -> Column:
    """False only for sets that sizes or parity sketches prove to be unlike.
    The columns are ``_n`` and ``_parity`` followed by ``one`` or ``other``."""
    n, m = F.col(f"_n{one}"), F.col(f"_n{other}")
    differing = sum(F.bit_count(F.col(f"_parity{one}")[i].bitwiseXOR(F.col(f"_parity{other}")[i])) for i in range(PARITY_WORDS))
    # Sets of this similarity differ in at most this part of their shingles.
    most = (1 - similarity) / (1 + similarity)
    return (F.least(n, m) >= similarity * F.greatest(n, m) - 1e-9) & (differing <= most * (n + m) + 1e-6)


def _colliding(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures agree on enough coordinates."""
    one, other = (
        signed.select(
            F.col("doc").alias(x), F.col("signature").alias(f"_{x}"), F.col("n_shingles").alias(f"_n{x}"), F.col("parity").alias(f"_parity{x}")
        )
        for x in "ab"
    )
    both = pairs.join(one, "a").join(other, "b").where(_may_be_similar("a", "b", similarity))
    return both.where(F.size(F.array_intersect("_a", "_b")) >= MIN_MATCHES).select("a", "b")


def _confirmed(pairs: DataFrame, rows: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough. Only the
    texts of these pairs are read into sets again."""
    pairs = stored(pairs, "pairs")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "involved")
    texts = rows.join(broadcast_if_small(involved, MAX_BROADCAST_ROWS), "doc").dropDuplicates(["doc"])
    sets = stored(texts.mapInArrow(lambda b: _shingle_sets(b, shingle), "doc long, shingles binary"), "sets", TEXT_ROWS)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(common >= similarity * (len(one) + len(other) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_a"))
    other = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_b"))
    joined = one.join(broadcast_if_small(pairs, MAX_BROADCAST_ROWS), "a").join(other, "b")
    return joined.select("a", "b", "_a", "_b").mapInArrow(similar, "a long, b long")


def _candidate_postings(signed: DataFrame) -> DataFrame:
    """Prefix of every document's shared lists, rarest first: ``token``, ``doc``."""
    tokens = signed.select("doc", F.explode("signature").alias("token"))
    lists = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = tokens.join(lists, "token").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("lists"))
    shared = shared.where(F.size("lists") >= MIN_MATCHES)
    prefix = F.slice("lists", F.lit(1), F.size("lists") - (MIN_MATCHES - 1))
    return shared.select("doc", F.explode(prefix).alias("_list")).select("_list.token", "doc")


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY
) -> DataFrame:
    """Key, ``n_shingles`` and ``component_id`` of every document: the smallest
    key among those it is linked with, directly or through others.

    Texts are compared by their sets of ``shingle`` consecutive lower-cased
    words, and linked from a Jaccard similarity of ``similarity`` (0.8 or
    more). Texts without words are linked with nothing. Keys are integers;
    rows with a null key are left out. Repeated keys share a group.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(
        rows.mapInArrow(
            lambda batches: _signatures(batches, shingle), "doc long, n_shingles long, sum1 long, sum2 long, signature array<long>, parity array<long>",
        ),
        "signatures",
        TEXT_ROWS,
    )
    # Equal sets count once, however many copies there are.
    same = ["n_shingles", "sum1", "sum2"]
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc").alias("first"), F.min_by(F.struct("signature", "parity"), "doc").alias("_of_first")
    )
    firsts = stored(firsts.select(*same, "first", "_of_first.*"), "different_sets")
    signed_firsts = firsts.select(F.col("first").alias("doc"), "n_shingles", "signature", "parity")
    postings = stored(_candidate_postings(signed_firsts), "postings")

    # One link per document: to the first member that most of its lists share.
    heads = postings.groupBy("token").agg(F.min("doc").alias("head"))
    votes = postings.join(heads, "token").where("doc != head").groupBy("doc", "head").count()
    stars = votes.groupBy(F.col("doc").alias("a")).agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("b"))
    links = stored(_confirmed(_colliding(stars, signed_firsts, similarity), rows, shingle, similarity), "links", TEXT_ROWS)
    joined = connected_components(links)

    # Lists that are connected by now are skipped; in the others, all pairs
    # across groups are compared, but for those within the largest group.
    group = F.coalesce("root", "doc")
    grouped = postings.join(joined, F.col("doc") == F.col("node"), "left").select("token", "doc", group.alias("group"))
    open_lists = grouped.groupBy("token", "group").count().groupBy("token").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("groups")
    )
    members = grouped.join(open_lists.where("groups > 1"), "token").join(signed_firsts.drop("signature"), "doc")
    members = stored(members, "open_lists")
    some, every = (
        members.select(
            "token", F.col("doc").alias(x), F.col("group").alias(f"_g{x}"), F.col("n_shingles").alias(f"_n{x}"), F.col("parity").alias(f"_parity{x}"), "main"
        )
        for x in "ab"
    )
    across = some.where("_ga != main").drop("main").join(every, "token").where("_ga != _gb and (_gb = main or a < b)")
    across = across.where(_may_be_similar("a", "b", similarity))
    pairs = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.unionByName(_confirmed(_colliding(pairs, signed_firsts, similarity), rows, shingle, similarity))
    joined = connected_components(links)

    roots = firsts.join(joined, F.col("first") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("root", "first").alias("_root")
    )
    found = signed.join(roots, [F.col(c) == F.col(f"_{c}") for c in same], "left")
    return found.select(F.col("doc").alias(key), "n_shingles", F.coalesce("_root", "doc").alias("component_id"))
