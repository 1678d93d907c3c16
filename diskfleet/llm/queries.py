"""The corpus operators applied to the tables of a folder with their
production settings. Each function takes a session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.llm import (
    embedding_duplicates,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passages,
    private_data,
    quality_rules,
    url_rules,
    vector_codes,
)
from diskfleet.llm.common import stored
from diskfleet.sources.tables import read_table


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages).drop("url")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge_quality(documents, carried=["doc_id"])


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return licenses.label_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the
    spans found by pattern and the list of all spans."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[private_data.count_kind("base", kind).alias(f"n_{kind}") for kind in private_data.PATTERNS],
        F.sha2(private_data.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        private_data.listed(F.sort_array(F.concat("base", "terms"))).alias("spans"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by
    checksum of their id, is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = documents.where(~held_out)
    found = language_id.identify_languages(documents.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in token sequences. The tokenizer files are in
    the folder that TOKENIZER_DIR names."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a digest of every text without passages of earlier ones."""
    cut = passages.remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates by pairs of words; the first of each is kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicate_groups(documents, shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of every vector; the first of each group is kept."""
    found = embedding_duplicates.linked_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all vectors, the errors of each label added up, and
    a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors, carried=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(coded, "codes")
    labels = stored(coded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error")), "labels")
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("_of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
