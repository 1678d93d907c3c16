"""Prepares a corpus for language-model training: documents in, packed token
sequences out.

Every stage takes a session, the documents so far and the folder with the
tables, and returns the documents it keeps; the last returns their places in
the sequences. :func:`run` writes each stage's result as Parquet and hands the
written table to the next, so a failed run can be looked into and resumed.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.llm.common import stored
from diskfleet.llm.mixing import mix_sources
from diskfleet.llm.near_duplicates import near_duplicate_groups
from diskfleet.llm.packing import pack_documents
from diskfleet.llm.private_data import remove_private_data
from diskfleet.llm.quality_rules import judge_quality
from diskfleet.operators.sizing import broadcast_if_small
from diskfleet.sources.sinks import new_run_folder
from diskfleet.sources.tables import read_table

#: Most rows of numbers that are broadcast to the texts.
MAX_BROADCAST_ROWS = 200_000
#: Column of a stored stage that numbers its rows, for the stage that reads it.
NUMBER = "number of the stored row"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, a number of its own for every row, as ids may be missing
    or repeated. Every later read finds the same numbers: those stored with the
    documents, or new ones, for which all documents are stored again."""
    if NUMBER in docs.columns:
        return docs.withColumn("_row", F.col(NUMBER))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates, by id.

    Of rows with the same id one is kept. Documents without an id are compared
    like all others and come last in their group.
    """
    rows = numbered(docs)
    contents = [c for c in docs.columns if c != NUMBER]
    places = stored(rows.select("_row", "doc_id", F.xxhash64(*contents).alias("_hash")), "places")
    repeated = places.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("_hash", "_row")).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    repeated = broadcast_if_small(repeated.where("_rows > 1").select("doc_id", "_first"), MAX_BROADCAST_ROWS)
    again = stored(places.join(repeated, "doc_id").where("_row != _first._row").select("_row"), "repeated")
    single = rows.join(broadcast_if_small(again, MAX_BROADCAST_ROWS), "_row", "left_anti")

    groups = stored(near_duplicate_groups(single, key="_row").select("_row", "component_id"), "groups")
    shared = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = groups.join(broadcast_if_small(shared, MAX_BROADCAST_ROWS), "component_id").join(places, "_row")
    members = stored(members.withColumn("_order", F.struct(F.isnull("doc_id"), "doc_id", "_hash", "_row")), "members")
    firsts = members.groupBy("component_id").agg(F.min("_order").alias("_first"))
    others = members.join(broadcast_if_small(firsts, MAX_BROADCAST_ROWS), "component_id").where("_row != _first._row")
    others = stored(others.select("_row").unionByName(again), "others")
    return rows.join(broadcast_if_small(others, MAX_BROADCAST_ROWS), "_row", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and the terms that disclose it by marks."""
    clean = remove_private_data(numbered(docs), key="_row").select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def repeat_to_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights."""
    rows = numbered(docs)
    copies = mix_sources(rows, carried=("_row",)).where("copies > 0").select("_row", "copies")
    repeated = rows.join(broadcast_if_small(stored(copies, "copies"), MAX_BROADCAST_ROWS), "_row")
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return repeated.withColumn("_copy", each).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _apart(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, with columns whose names begin like its working columns
    (``_``) renamed while it runs."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"column {i} {c}" for i, c in enumerate(docs.columns) if c.startswith("_")}
        found = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return found.withColumnsRenamed({new: old for old, new in names.items()})

    return run_stage


STAGES = [
    ("quality rules", _apart(keep_good_documents)),
    ("near duplicates", _apart(keep_one_of_each_group)),
    ("personal data", _apart(hide_personal_data)),
    ("source mix", _apart(repeat_to_mix)),
    ("packing", _apart(pack_sequences)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        found = stage(spark, docs, sf_dir)
        found.withColumn(NUMBER, F.monotonically_increasing_id()).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.drop(NUMBER)
