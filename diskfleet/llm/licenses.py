"""License scan by diagonal voting.

All rolling word k-grams of the documents are joined to the positions they
have in the license templates. Matches of one passage share the difference
between the two positions (a diagonal); diagonals are counted, neighbouring
ones, parted by added or dropped words, are merged, and spans that cover
enough of their template are verified. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diskfleet.llm.common import lower_ascii

#: (label, phrase): found where all words of the phrase stand consecutively.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: (label, text): notices that are found even when some words differ.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
)
PHRASE_GRAM = 2
NOTICE_GRAM = 4
#: Share of a notice's k-grams that must be found, and how far diagonals of
#: one passage may lie apart, in words.
MIN_SHARE = 0.5
MAX_SHIFT = 4

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Words as written: ASCII letters and digits and all other characters."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), lambda w: w != "")


def _gram(words: Column | str, at: Column, k: int) -> Column:
    """The ``k`` lower-cased words from position ``at`` (from 1)."""
    return F.transform(F.slice(words, at, F.lit(k)), lower_ascii)


def _template_grams(spark: SparkSession, templates: list[tuple[str, str]], k: int) -> DataFrame:
    """One row per k-gram of every template: its hash, words and position."""
    rows = [(f"{k}:{n}", label, text) for n, (label, text) in enumerate(templates)]
    df = spark.createDataFrame(rows, "template string, label string, text string")
    df = df.withColumn("w", license_words(F.col("text"))).where(F.size("w") >= k)
    df = df.withColumn("n_grams", F.size("w") - (k - 1))
    df = df.select("template", "label", "n_grams", "w", F.explode(F.sequence(F.lit(1), "n_grams")).alias("at"))
    gram = _gram("w", F.col("at"), k)
    return df.select("template", "label", "n_grams", "at", gram.alias("gram"), F.xxhash64(gram).alias("hash"))


def _hits(k: int, hashes: list[int]) -> Column:
    """Places and words of those k-grams of ``_words`` that a template has.

    ``_places`` holds the places whose word begins some template's k-gram.
    """
    found = F.filter("_places", lambda i: F.xxhash64(_gram("_words", i, k)).isin(hashes) & (F.size("_words") - i >= k - 1))
    return F.coalesce(
        F.transform(found, lambda i: F.struct(i.alias("place"), _gram("_words", i, k).alias("gram"))),
        F.array().cast("array<struct<place:int,gram:array<string>>>"),
    )


def find_licenses(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Spans of license phrases and notices; each text has a row at least.

    Returns key, ``n_words`` and, null where a candidate span was not verified
    or the text has none, ``template``,
    ``label``, ``is_phrase``, ``first`` and ``last`` (the words, from 0, where
    the first and last matching k-gram start) and ``share`` (of the template's
    k-grams found, 0 to 1). Null texts have no words; repeated rows count
    once. Other columns are ignored.
    """
    spark = documents.sparkSession
    grams = _template_grams(spark, list(phrases), PHRASE_GRAM).withColumn("is_phrase", F.lit(True)).unionByName(
        _template_grams(spark, list(notices), NOTICE_GRAM).withColumn("is_phrase", F.lit(False))
    )
    by_size: dict[int, list[int]] = {PHRASE_GRAM: [], NOTICE_GRAM: []}
    starters = set()
    for row in grams.select("gram", "hash").collect():  # as many as the templates have
        by_size[len(row.gram)].append(row.hash)
        starters.add(row.gram[0])
    document = ["_key", "_text", "n_words"]
    worded = documents.select(
        F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("_text"), license_words(F.col(text)).alias("_words")
    )
    worded = worded.withColumn(
        "_places",
        F.filter(
            F.transform("_words", lambda w, i: F.when(F.lower(w).isin(sorted(starters)), i + 1)), lambda i: i.isNotNull()
        ),
    )
    hits = worded.select(
        "_key",
        "_text",
        F.size("_words").cast("long").alias("n_words"),
        F.concat(*[_hits(k, hashes) for k, hashes in by_size.items()]).alias("_hits"),
    )
    # A separate step, so that the words are not copied to every hit.
    hits = hits.select(*document, F.explode_outer(F.col("_hits")).alias("hit")).select(*document, "hit.place", F.col("hit.gram").alias("found"), F.xxhash64("hit.gram").alias("found_hash"))
    # The words are compared as well, so equal hashes cannot mislead.
    votes = hits.join(
        F.broadcast(grams), (F.col("found_hash") == F.col("hash")) & (F.col("found") == F.col("gram")), "left"
    )
    template = ["template", "label", "is_phrase", "n_grams"]
    place = ["place", "at"]
    diagonals = (
        votes.select(*document, *template, *place)
        .distinct()  # repeated rows vote once
        .groupBy(*document, *template, (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(
            F.count(F.lit(1)).alias("votes"),
            (F.min("place") - 1).cast("long").alias("first"),
            (F.max("place") - 1).cast("long").alias("last"),
        )
    )
    # A phrase must lie whole on one diagonal, so its diagonals stay apart.
    near = Window.partitionBy("_key", "_text", "template").orderBy("first", "diagonal")
    parted = (
        F.col("is_phrase")
        | (F.col("diagonal") - F.lag("diagonal").over(near) > MAX_SHIFT)
        | (F.col("first") - F.lag("last").over(near) > NOTICE_GRAM + MAX_SHIFT)
    )
    spans = (
        diagonals.withColumn("_new", F.coalesce(parted, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_new").over(near))
        .groupBy(*document, *template, "_span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    spans = spans.withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
    verified = F.col("share") >= F.when(F.col("is_phrase"), 1.0).otherwise(min_share)
    return spans.select(
        F.col("_key").alias(key),
        "_text",
        "n_words",
        *[F.when(verified, F.col(c)).alias(c) for c in ("template", "label", "is_phrase", "first", "last", "share")],
    )


def label_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: what :func:`find_licenses` found in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    phrases, ``labels`` and ``score`` (best share) the notices as well.
    """
    found = find_licenses(documents, key, text, **options)
    phrase = F.coalesce(F.col("is_phrase"), F.lit(False))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    return found.groupBy(key, "_text", "n_words").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("_text")
