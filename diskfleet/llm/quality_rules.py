"""Quality rules whose cutoffs adapt to each language and source.

Every document gets a few counts (words, symbols, repeated lines and
passages). Mergeable quantile sketches summarise these per language and
source; a document far above the bulk of its own group is rejected, so terse
or symbol-rich sources are not punished for their style.

A sketch counts documents per bucket of a logarithmic scale. Sketches merge by
adding counts, in any order with the same result, so reruns agree. Everything
is a DataFrame expression; only counts per bucket are shuffled, so a source
with a third of all rows costs no more than a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskfleet.llm.common import stored, words
from diskfleet.operators.sizing import broadcast_if_small

#: Fewest words of an acceptable document, and the largest percentage of its
#: words that may lie in repeated passages.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words of a passage that count as repeated when found twice.
PASSAGE = 8
#: Ratios (per word) judged against the group, and the slack that is always
#: allowed above the group's upper quartile.
RATIOS = {"symbol_ratio": 0.10, "dup_line_ratio": 0.05, "repeat_ratio": 0.25, "shout_ratio": 0.15}
#: A ratio is an outlier this many interquartile ranges above the upper quartile.
FENCE = 3.0
#: Every group's sketch takes in that of its whole language, which weighs as
#: much as this many documents: small groups follow their language, large ones
#: themselves.
LANGUAGE_WEIGHT = 100.0
#: Upper bound of a sketch's bucket, divided by its lower bound.
BUCKET_STEP = 1.05
#: Most groups whose cutoffs, and most buckets of all languages that are broadcast.
MAX_BROADCAST_GROUPS = 100_000
MAX_BROADCAST_BUCKETS = 500_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts")


def text_counts(documents: DataFrame, text: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Adds the counts of :data:`COUNTS` (all long) to every document.

    Null texts count as empty. Existing columns of those names are replaced.
    ``carried`` names the columns to keep (default: all).
    """
    kept = [f"`{c}`" for c in carried or documents.columns if c.lower() not in COUNTS]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    df = documents.select(
        *kept,
        words(F.col(text)).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"[^!]++", "")).cast("long").alias("n_shouts"),
    )
    df = df.select(
        *kept,
        "n_symbols",
        "n_shouts",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Hash of the passage that starts at each word.
    passages = F.when(
        F.size("_hashes") >= PASSAGE,
        F.transform(
            F.sequence(F.lit(1), F.size("_hashes") - (PASSAGE - 1)),
            lambda i: F.xxhash64(F.slice("_hashes", i, F.lit(PASSAGE))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_passages", passages)
    # Most texts repeat nothing; only the others sort their passages.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_passages")) < F.size("_passages"),
            F.sort_array(F.transform("_passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = F.filter(
        "_sorted",
        lambda p, k: (p["h"] == F.get("_sorted", k + 1)["h"]) | (p["h"] == F.get("_sorted", k - 1)["h"]),
    )
    df = df.withColumn("_starts", F.sort_array(F.transform(repeated, lambda p: p["i"])))
    covered = F.aggregate(
        F.transform(
            "_starts",
            lambda at, k: F.least(F.lit(PASSAGE), F.coalesce(F.get("_starts", k + 1) - at, F.lit(PASSAGE))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return df.select(*kept, *COUNTS[:4], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_shouts")


def _ratios() -> dict[str, Column]:
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_ratio": F.col("n_symbols") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / per_word,
        "repeat_ratio": F.col("n_repeat_words") / per_word,
        "shout_ratio": F.col("n_shouts") / per_word,
    }


def ratio_sketches(counted: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Documents with words per language, source, ratio and bucket (null: a ratio of 0)."""
    places = [
        F.struct(
            F.lit(name).alias("ratio"),
            F.when(r > 0, F.ceil(F.log(r.cast("double")) / math.log(BUCKET_STEP)).cast("int")).alias("bucket"),
        )
        for name, r in _ratios().items()
    ]
    groups = [F.col(language).alias("_lang"), F.col(source).alias("_source")]
    placed = counted.where(F.col("n_words") > 0).select(*groups, F.inline(F.array(*places)))
    return placed.groupBy("_lang", "_source", "ratio", "bucket").agg(F.count(F.lit(1)).cast("double").alias("n"))


def group_cutoffs(counted: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Largest accepted ratio per language and source, from merged sketches."""
    sketches = stored(ratio_sketches(counted, language, source), "sketches")
    merged = sketches.groupBy(F.col("_lang").alias("_of"), F.col("ratio"), F.col("bucket")).agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("_of", "ratio"))
    languages = broadcast_if_small(stored(merged.withColumn("n", LANGUAGE_WEIGHT * share), "languages"), MAX_BROADCAST_BUCKETS)
    groups = sketches.select("_lang", "_source").distinct()
    added = groups.join(languages, F.col("_lang").eqNullSafe(F.col("_of"))).select(*sketches.columns)
    blended = sketches.unionByName(added).groupBy("_lang", "_source", "ratio", "bucket").agg(F.sum("n").alias("n"))

    sketch = Window.partitionBy("_lang", "_source", "ratio")
    ranked = blended.withColumn("_upto", F.sum("n").over(sketch.orderBy("bucket")))
    ranked = ranked.withColumn("_all", F.max("_upto").over(sketch))
    middle = F.coalesce(F.pow(F.lit(BUCKET_STEP), F.col("bucket") - 0.5), F.lit(0.0))
    quartiles = ranked.groupBy("_lang", "_source", "ratio").agg(
        *[F.min(F.when(F.col("_upto") >= q * F.col("_all"), middle)).alias(at) for at, q in (("_low", 0.25), ("_high", 0.75))]
    )
    fence = F.col("_high") + FENCE * (F.col("_high") - F.col("_low"))
    return quartiles.groupBy("_lang", "_source").agg(
        *[F.max(F.when(F.col("ratio") == name, fence + slack)).alias(f"_max_{name}") for name, slack in RATIOS.items()]
    )


def judge_quality(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    carried: list[str] | None = None,
) -> DataFrame:
    """Adds the counts, ``base_failed`` and ``kept`` to every document.

    ``base_failed``: fewer than :data:`MIN_WORDS` words, or too many of them
    in repeated passages. ``kept``: passes that and lies within the cutoffs
    of its language and source (null is a group of its own). Columns of those
    names are replaced; repeated rows are judged alike. ``carried`` names the
    columns to return with them (default: all); without the text among them,
    no text is stored in between.
    """
    documents = documents.drop(*[c for c in documents.columns if c.lower() in ("base_failed", "kept")])
    carried = carried or documents.columns
    needed = list(dict.fromkeys([*carried, language, source]))
    counted = stored(text_counts(documents, text, needed), "text_counts")
    cutoffs = broadcast_if_small(stored(group_cutoffs(counted, language, source), "cutoffs"), MAX_BROADCAST_GROUPS)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    within = F.lit(True)
    for name, ratio in _ratios().items():
        within = within & F.coalesce(ratio <= F.col(f"_max_{name}"), F.lit(True))
    joined = counted.join(
        cutoffs,
        F.col(language).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")),
        "left",
    )
    returned = [c for c in counted.columns if c in carried or c in COUNTS]
    return joined.select(
        *[f"`{c}`" for c in returned], failed.alias("base_failed"), (~failed & within).alias("kept")
    )
