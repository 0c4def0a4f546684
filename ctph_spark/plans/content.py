"""Jobs that hash raw content (received files, shared documents) and compare it.

Hashing is the only per-row Python work: a vectorized UDF over Arrow
batches, run where the rows are scanned; ``spark.sql.files.maxPartitionBytes``
sets how finely a scan is divided. Hashed digests are checkpointed once and
reused by both sides of a comparison, so no file is hashed twice in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.functions.ctph import hash_content, hash_text
from ctph_spark.operators import index as I
from ctph_spark.operators import lookup as L
from ctph_spark.operators.selfjoin import entity_pairs, self_pairs
from ctph_spark.plans import store
from ctph_spark.session import materialize, work_dir
from ctph_spark.sources import sinks
from ctph_spark.sources.tables import load

BLOB_INDEX_COLUMNS = ("blob_id", "sha256", "digest", "block_size", "grams", "double_grams")
PROBE_EVERY = 10


def blob_digests(blobs: DataFrame) -> DataFrame:
    """(blob_id, digest) for every blob with content."""
    rows = blobs.where(F.col("content").isNotNull()).select("blob_id", "content")
    return rows.select("blob_id", hash_content("content").alias("digest"))


def _hashed_blobs(spark, tables_dir) -> DataFrame:
    return materialize(blob_digests(load(spark, tables_dir, "file_blobs")))


def hash_blob_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy digest of every received file's bytes."""
    return blob_digests(load(spark, tables_dir, "file_blobs"))


def blob_index(blobs: DataFrame) -> DataFrame:
    """Blob index rows: blob_id, lower-cased sha256, digest and its grams."""
    rows = blobs.where(F.col("content").isNotNull()).select("blob_id", "sha256", "content")
    hashed = rows.select("blob_id", F.lower("sha256").alias("sha256"), hash_content("content").alias("digest"))
    return I.add_grams(hashed).select(*BLOB_INDEX_COLUMNS)


def skipped_blobs(blobs: DataFrame) -> DataFrame:
    """Blobs without content, which cannot be hashed."""
    return blobs.where(F.col("content").isNull()).select("blob_id")


def hash_blobs_and_index(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hash received files, store them as a blob index plus a skipped list, and read the index back."""
    folder = folder or work_dir(spark, "blob-index")
    blobs = load(spark, tables_dir, "file_blobs")
    sinks.save_table(blob_index(blobs), f"{folder}/index")
    sinks.save_table(skipped_blobs(blobs), f"{folder}/skipped")
    return spark.read.parquet(f"{folder}/index").select(*BLOB_INDEX_COLUMNS)


def blob_lookup_against_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar corpus digests of each received file."""
    hashed = _hashed_blobs(spark, tables_dir)
    probes = I.digest_index(hashed)
    matches = L.lookup_many(store.corpus_digests(spark, tables_dir), probes)
    return hashed.select("blob_id", F.col("digest").alias("probe_digest")).join(matches, "probe_digest").select(
        "blob_id", F.col("probe_digest").alias("blob_digest"), "corpus_digest", "score"
    )


def blob_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of received files with similar content (exact copies score 100)."""
    hashed = _hashed_blobs(spark, tables_dir)
    pairs = self_pairs(I.digest_index(hashed))
    return entity_pairs(hashed, "blob_id", pairs).select(
        F.col("id_a").alias("blob_a"), F.col("id_b").alias("blob_b"), "score"
    )


def blob_duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more received files with byte-identical content."""
    blobs = load(spark, tables_dir, "file_blobs").where(F.col("content").isNotNull())
    keyed = blobs.select(
        F.sha2("content", 256).alias("sha256"), "blob_id", "received_at", F.length("content").alias("size")
    )
    groups = keyed.groupBy("sha256").agg(
        F.count("*").alias("n_blobs"),
        F.min(F.struct("received_at", "blob_id")).alias("first"),
        F.sort_array(F.collect_list("blob_id")).alias("blob_ids"),
        F.first("size").cast("bigint").alias("size_bytes"),
    )
    return groups.where(F.col("n_blobs") >= 2).select(
        "sha256", "n_blobs", F.col("first.blob_id").alias("first_blob_id"), "blob_ids", "size_bytes"
    )


def document_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest) of the UTF-8 text of each document (null text, null digest)."""
    rows = docs.select("doc_id", "text")
    return rows.select("doc_id", hash_text("text").alias("digest"))


def hash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy digest of each document's UTF-8 text (null text, null digest)."""
    return document_digests(load(spark, tables_dir, "documents"))


def _hashed_documents(spark, tables_dir) -> DataFrame:
    """Digests of the documents that have text, written once for the job."""
    docs = load(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    return materialize(document_digests(docs))


def document_probe_lookup(spark: SparkSession, tables_dir: str, every: int = PROBE_EVERY) -> DataFrame:
    """Which documents resemble the probe documents (every ``every``-th doc_id)?"""
    hashed = _hashed_documents(spark, tables_dir)
    corpus = I.digest_index(hashed)
    probes = I.digest_index(hashed.where(F.col("doc_id") % every == 0))
    return L.lookup_many(corpus, probes)


def document_similarity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different documents whose texts are similar by fuzzy digest."""
    hashed = _hashed_documents(spark, tables_dir)
    pairs = self_pairs(I.digest_index(hashed))
    return entity_pairs(hashed, "doc_id", pairs).select(
        F.col("id_a").alias("doc_a"), F.col("id_b").alias("doc_b"), "score"
    )
