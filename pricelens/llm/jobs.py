"""The operators of this subpackage over the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns a digest of
its operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (contamination, divergence, language, mixing, passages, quality, repeats, simhash, tokens,
                           toxicity, vectors, warc)
from pricelens.session import materialize
from pricelens.sources.tables import table_path

CONTEXT_TOKENS = 2048


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(key: str, folds: int) -> Column:
    """Fold of a row, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact tokens of every document, and how much of it fits a context window."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        tables = tokens.prefix_token_counts(_read(spark, data_dir, "documents"), file.read())
    counted = tables.withColumn("n_tokens", tokens.total_tokens())
    over = F.col("n_tokens") > CONTEXT_TOKENS
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"),
                          F.when(over, tokens.bytes_within(CONTEXT_TOKENS))
                          .otherwise(F.col("n_bytes")).alias("fitting_bytes"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    return language.identify_language(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the written archives describes it."""
    records = warc.archive_pages(_read(spark, data_dir, "pages"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                          "record_type", "refers_to")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's target."""
    mix = mixing.mix_sources(_read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeats of smaller documents are removed."""
    found = repeats.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "report.n_bytes", "report.n_removed", "report.n_spans",
                        F.sha2("report.kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = contamination.find_contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    groups = vectors.vector_groups(_read(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    measured = materialize(quality.measure_texts(_read(spark, data_dir, "documents")))
    model = quality.learn_quality(measured, _read(spark, data_dir, "labels").where(~held_out))
    return measured.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    scored = toxicity.score_toxicity(_read(spark, data_dir, "documents"),
                                     _read(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of every language, and their most typical terms."""
    return divergence.source_divergence(_read(spark, data_dir, "documents"))


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once word passages found earlier are removed."""
    found = passages.remove_passages(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
