"""From raw documents to a training mix, in five stages.

Each stage takes all that the one before kept, as reread from the shared folder:
language identification, near-duplicate removal, removal of repeated passages, removal
of benchmark leaks, and mixing of the sources.  ``run`` returns the copies of documents
that make up the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import contamination, language, mixing, repeats, simhash
from pricelens.session import fresh_dir, materialize
from pricelens.sources.tables import table_path

# Smallest share of the compressed size that a text's language must save against the
# second best: below it nothing tells the two apart.
LANGUAGE_MARGIN = 0.001


# Ids made for documents without one start here, above those that sources give.
MADE_IDS = 1 << 62


def with_ids(docs: DataFrame) -> DataFrame:
    """Documents without an id get one that follows from their text, so that every stage
    can name them."""
    made = F.xxhash64("text").bitwiseAND(F.lit(MADE_IDS - 1)) + F.lit(MADE_IDS)
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, with that language in ``lang``.  Documents
    without any letter go, and those that fit two languages alike; texts too short to
    tell, which no language makes smaller, keep the language they had.  Every document has an id afterwards."""
    docs = with_ids(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language.identify_language(rows, language.learn_dictionaries(docs), id_col="row",
                                       min_margin=LANGUAGE_MARGIN)
    lang = F.when(F.col("margin") > 0, F.col("lang_pred")).otherwise(F.coalesce("row.lang", "lang_pred"))
    return found.where(~F.col("rejected")).select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of every id; of several, the one whose columns sort last.  Only rows of
    repeated ids are brought together."""
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    chosen = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.max(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(chosen)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once."""
    docs = one_row_per_id(docs)
    groups = simhash.simhash_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that a document with a smaller id also has.
    A character cut in half at the edge of a passage goes with it."""
    found = repeats.remove_repeats(docs)
    kept = F.col("report.kept").cast("string")
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return (found.withColumn("text", text).select("row.*", "text")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaked = contamination.find_contamination(docs, benchmark).where(F.size("hits") > 0).select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The copies of every document in the mix, numbered from 1 by ``copy``, which takes the
    place of a column of that name.  Documents left without words are no part of it."""
    copies = mixing.mix_sources(docs).where("copies > 0 AND size > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"))
    return rows.join(copies, "doc_id").select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
