"""Jobs over the report table: scanning, validation, indexing, catalogs.

Every job takes (spark, tables_dir), where ``tables_dir`` holds the
service's tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D
from ctph_spark.operators import approx as A
from ctph_spark.operators import index as I
from ctph_spark.operators import reports as R
from ctph_spark.plans import store
from ctph_spark.session import work_dir
from ctph_spark.sources import sinks
from ctph_spark.sources.tables import declared, load

TAKE_PROBES_N = 100


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "file_hashes")


def scan_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report row, unchanged, read with the declared schema."""
    return _reports(spark, tables_dir)


def parse_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: trimmed digest, its parts when valid, else the reason it is invalid."""
    return I.parse_digests(_reports(spark, tables_dir))


def normalize_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid report digest: both signatures with long runs collapsed."""
    return I.normalize_digests(_reports(spark, tables_dir))


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid report: block size and the distinct 40-bit grams of both signatures."""
    return I.build_index(_reports(spark, tables_dir))


def build_text_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid report, all its columns plus readable string 7-grams (no run collapsing)."""
    return I.build_text_index(_reports(spark, tables_dir)).select(
        "obs_id", "sha256", "digest", "file_size", "file_type", "feed_id", "first_seen",
        "ingested_at", "verdict", "family_tag", "block_size", "sig", "double_sig", "grams", "double_grams",
    )


def explode_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: one posting per distinct digest, part and gram, with the gram's scale."""
    return I.explode_index(_reports(spark, tables_dir))


def save_index(spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "error") -> DataFrame:
    """Store the report index at ``target`` (a fresh work folder by default) and read it back."""
    target = target or f"{work_dir(spark, 'saved-index')}/index"
    store.save_index(I.build_index(_reports(spark, tables_dir)), target, mode=mode)
    return sinks.read_table(spark, target)


def take_probes(spark: SparkSession, tables_dir: str, n: int = TAKE_PROBES_N) -> DataFrame:
    """The first ``n`` index rows by digest (binary order), then obs_id: a repeatable probe set."""
    idx = store.corpus_index(spark, tables_dir).reports(spark)
    # orderBy + limit plans as a per-partition top-n merged once: n rows move, not the index.
    return idx.orderBy("digest", "obs_id").limit(n)


def index_corpus(spark: SparkSession, tables_dir: str, name: str | None = None, folder: str | None = None) -> DataFrame:
    """Validate the reports and store the gram index and a quarantine of invalid digests.

    The index is written to ``folder`` (a new one in the shared work area by
    default; an existing index is refused). With ``name``, it becomes the
    index that lookups, merges and later sessions on the same catalog read by
    that name. Returns the stored report index.
    """
    return _index(_reports(spark, tables_dir), name, folder)


def index_catalog_table(spark: SparkSession, table: str, name: str | None = None, folder: str | None = None) -> DataFrame:
    """The same for reports that lie in a table of the catalog."""
    return _index(declared(spark.table(table), "file_hashes"), name, folder)


def _index(reports: DataFrame, name: str | None, folder: str | None) -> DataFrame:
    spark = reports.sparkSession
    built = store.index_reports(reports, folder or work_dir(spark, "index-corpus"))
    if name:
        store.publish(spark, name, built)
    return built.reports(spark)


def repair_quarantined_digests(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Find digests for quarantined reports and index them, so that lookups find these files too.

    Stores the next version of the index ``name`` (or of the session's index,
    which stays as it is) with the repaired reports; those that nothing tells
    a digest for stay in its quarantine with the reason. Reports that the
    index holds already keep their row. Repair an index before merging
    corrections into it, since a merge may have deleted a report on purpose.
    """
    current = store.named_index(spark, name) if name else store.corpus_index(spark, tables_dir)
    folder = work_dir(spark, "repaired-index")
    repairs = sinks.read_table(spark, sinks.save_table(R.repaired_digests(_reports(spark, tables_dir)), f"{folder}/repairs"))
    held = current.reports(spark).select(*I.INDEX_COLUMNS)
    found = repairs.where(F.col("repaired_digest").isNotNull()).select("obs_id", F.col("repaired_digest").alias("digest"))
    fresh = I.add_grams(found.join(held.select("obs_id"), "obs_id", "left_anti")).select(*I.INDEX_COLUMNS)
    rest = repairs.where(F.col("repaired_digest").isNull()).select("obs_id", "digest", D.digest_error("digest").alias("error"))
    built = store.write_version(held.unionByName(fresh), rest, folder)
    if name:
        store.publish(spark, name, built)
    return repairs


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one clean row per report, with normalized hashes and labels and a checked digest, and read it back."""
    return store.clean_reports(spark, tables_dir)


def block_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per block size and their share of all reports with a valid digest."""
    return R.block_size_histogram(_reports(spark, tables_dir))


def index_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block size: reports, digests, gramless digests, postings and the busiest digest."""
    idx = store.corpus_index(spark, tables_dir)
    per_digest = idx.reports(spark).groupBy("digest", "block_size").agg(F.count("*").alias("n_reports"))
    digests = idx.digests(spark).select(
        "digest",
        F.size("grams").alias("ng"),
        F.size("double_grams").alias("nd"),
    )
    joined = per_digest.join(digests, "digest")
    return joined.groupBy("block_size").agg(
        F.sum("n_reports").alias("n_reports"),
        F.count("*").alias("n_digests"),
        F.sum(F.when((F.col("ng") == 0) & (F.col("nd") == 0), 1).otherwise(0)).cast("bigint").alias("n_gramless"),
        F.sum("ng").cast("bigint").alias("n_sig_postings"),
        F.sum("nd").cast("bigint").alias("n_double_postings"),
        F.max("n_reports").alias("max_reports_per_digest"),
    )


def distinct_digest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid digest: reports, files, feeds, first and last sighting."""
    return R.distinct_digest_catalog(clean_reports(spark, tables_dir))


def invalid_digest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed or missing digests per feed and reason, with an example report."""
    return R.invalid_digest_report(clean_reports(spark, tables_dir), load(spark, tables_dir, "source_feeds"))


def sha256_digest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files reported with more than one different valid digest."""
    return R.sha256_digest_conflicts(clean_reports(spark, tables_dir))


def shared_digest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests carried by several different files."""
    return R.shared_digest_files(clean_reports(spark, tables_dir))


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each pair of feeds reports in common, with the Jaccard index."""
    return R.feed_overlap(clean_reports(spark, tables_dir))


def approx_distinct_digests_per_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct digests per feed and day of first sighting (HyperLogLog++)."""
    return R.approx_distinct_digests_per_feed_day(clean_reports(spark, tables_dir))


def gram_skew_profile(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The most shared (scale, gram) keys of the corpus and the pair load each creates."""
    return A.gram_skew_profile(store.corpus_digests(spark, tables_dir), top)


def approx_hot_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(scale, gram) keys shared by at least 0.1% of distinct digests, with estimated counts."""
    return A.approx_hot_grams(store.corpus_digests(spark, tables_dir))
