"""Proposals for the watchlist."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.operators import index as I
from ctph_spark.operators import lookup as L
from ctph_spark.operators import reports as R
from ctph_spark.operators.coverage import greedy_coverage
from ctph_spark.operators.selfjoin import both_directions, self_pairs
from ctph_spark.plans import store
from ctph_spark.session import materialize
from ctph_spark.sources.tables import load

SUGGESTIONS = 20


def missed_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(digest, weight): digests of malicious reports that no active watchlist entry resembles, with their reports."""
    clean = R.valid_reports(store.clean_reports(spark, tables_dir)).where("verdict = 'malicious'")
    bad = materialize(clean.groupBy("digest").agg(F.count_distinct("obs_id").alias("weight")))
    index = materialize(I.add_grams(bad.select("digest")).select(*I.DIGEST_INDEX_COLUMNS))
    entries = R.watch_entries(load(spark, tables_dir, "watchlist"))
    watched = L.lookup_many(index, materialize(I.digest_index(entries))).select(F.col("corpus_digest").alias("digest")).distinct()
    return bad.join(watched, "digest", "left_anti")


def suggest_watchlist_entries(spark: SparkSession, tables_dir: str, k: int = SUGGESTIONS) -> DataFrame:
    """The digests that, once watched, would catch the most malicious reports that the watchlist misses today.

    One row per proposal in order: the reports it adds to the proposals before
    it, and those caught so far. Equal proposals come by smallest digest.
    """
    missed = missed_digests(spark, tables_dir)
    # ids in the digests' order, so that ties fall to the smallest digest
    items = materialize(missed.orderBy("digest").withColumn("item", F.monotonically_increasing_id()))
    pairs = both_directions(self_pairs(materialize(I.add_grams(items.select("digest")).select(*I.DIGEST_INDEX_COLUMNS))))
    ids = items.select("digest", "item")
    linked = (
        pairs.join(ids, "digest")
        .withColumnRenamed("item", "candidate")
        .join(ids.withColumnRenamed("digest", "other"), "other")
        .select("candidate", "item")
    )
    catches = linked.unionByName(ids.select(F.col("item").alias("candidate"), "item"))
    chosen = greedy_coverage(catches, items.select("item", "weight"), k)
    so_far = accumulate(n for _, n in chosen)
    rows = [(rank, item, n, total) for rank, ((item, n), total) in enumerate(zip(chosen, so_far, strict=True), 1)]
    ranked = spark.createDataFrame(rows, "rank int, item bigint, n_new bigint, n_caught bigint")
    return ranked.join(ids, "item").select("rank", "digest", "n_new", "n_caught")
