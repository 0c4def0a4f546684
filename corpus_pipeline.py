"""From raw documents to training-ready token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what the next one works
on; all but the last keep the columns of the documents. ``run`` writes each
stage's result to the shared work area and reads it back, so a lost executor
never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.common import stored, table
from ctph_spark.llm.language import UNDETERMINED, add_language, train_language_model
from ctph_spark.llm.mixing import mix_sources
from ctph_spark.llm.overlap import similar_documents
from ctph_spark.llm.pieces import piece_model, segment_texts
from ctph_spark.llm.repeats import without_repeats


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in the language where it is missing.

    Where no document has a language to learn from, it stays undetermined.
    """
    written = (F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    judged = add_language(docs, train_language_model(docs)).where(written)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each id and text, since ids can be missing or shared by different texts."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The same documents with their keys as ids, for operators that go by id."""
    return docs.drop("doc_id").withColumnRenamed("_key", "doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, once."""
    groups = similar_documents(_by_key(_keyed(docs)))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key")).distinct()
    return _keyed(docs).join(first, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    copies = mix_sources(_by_key(_keyed(docs))).groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").cast("int").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_time")
    return _keyed(docs).join(copies, "_key").where("_copies > 0").select(*docs.columns, times).drop("_time")


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text."""
    return segment_texts(docs, piece_model())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("piece ids", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
