"""Lookup jobs: candidates, scores, single and batch lookups, audits, request reports.

Probe sets (requests, watchlist entries, samples) are matched against the
stored corpus digest index with :func:`ctph_spark.operators.lookup.lookup_many`.
Report-level outputs join the match set back to reports only after the
reports are pre-aggregated per digest, so the one very common digest does
not turn into a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D
from ctph_spark.operators import candidates as C
from ctph_spark.operators import index as I
from ctph_spark.operators import lookup as L
from ctph_spark.operators import reports as R
from ctph_spark.operators.topk import top_k_per_group
from ctph_spark.plans import store
from ctph_spark.plans.corpus import take_probes
from ctph_spark.session import materialize
from ctph_spark.sources.tables import load

TOP_K = 10
KNN_NEIGHBOURS = 5
BACKTEST_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MIN_TRUST = 4
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def _corpus(spark, tables_dir):
    return store.corpus_digests(spark, tables_dir)


def _probes(spark, tables_dir):
    return store.probe_digests(spark, tables_dir)


def match_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (corpus_digest, probe_digest, score >= 1) for the distinct valid request digests."""
    return L.lookup_many(_corpus(spark, tables_dir), _probes(spark, tables_dir))


def candidates_overlap(spark: SparkSession, tables_dir: str, strategy: str = "postings") -> DataFrame:
    """Distinct corpus/request pairs whose gram sets meet at a common scale, identical pairs included.

    The pairs are found by the postings equi-join by default; strategy
    "overlap" joins parts on scale and tests array overlap instead, which
    gives the same pairs but compares every part at a scale.
    """
    corpus, probes = _corpus(spark, tables_dir), _probes(spark, tables_dir)
    if strategy == "overlap":
        return C.candidates_overlap(corpus, probes, include_identical=True)
    return C.candidates_postings(corpus, probes, include_identical=True)


def candidates_postings(spark: SparkSession, tables_dir: str, include_identical: bool = False) -> DataFrame:
    """The same pairs from the postings equi-join; identical pairs left out by default."""
    return C.candidates_postings(_corpus(spark, tables_dir), _probes(spark, tables_dir), include_identical)


def all_pairs(spark: SparkSession, tables_dir: str, probe: str | None = None) -> DataFrame:
    """Brute force: every valid report whose digest differs from the probe, duplicates kept.

    The probe defaults to the most frequent digest. It is a single literal,
    so each report row is paired with it in place, with no join.
    """
    reports = load(spark, tables_dir, "file_hashes")
    p = probe.strip(D.TRIM_CHARS) if probe else _default_digest(spark, tables_dir, None)
    rows = I.valid_only(I.dedupe_reports(reports.select("obs_id", "digest")))
    return rows.where(F.col("digest") != F.lit(p)).select(
        F.col("digest").alias("corpus_digest"), F.lit(p).alias("probe_digest")
    )


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate corpus/request pair with its 0-100 score, zeros kept."""
    return L.score_pairs(candidates_overlap(spark, tables_dir)).select("corpus_digest", "probe_digest", "score")


def _default_digest(spark, tables_dir, digest):
    """The given digest, or the one carried by the most reports (counted on the stored index)."""
    if digest is not None:
        return digest
    return store.most_frequent_indexed_digest(store.corpus_index(spark, tables_dir).reports(spark))


def lookup_one_digest(
    spark: SparkSession, tables_dir: str, digest: str | None = None, index: str | None = None
) -> DataFrame:
    """Corpus digests similar to one digest (default: the most frequent one), with scores.

    ``index`` names the index to read; by default the report table's own.
    """
    d = _default_digest(spark, tables_dir, digest)
    return L.lookup_one(spark, store.corpus_digests(spark, tables_dir, index), d)


def lookup_many_digests(
    spark: SparkSession, tables_dir: str, strategy: str = "postings", index: str | None = None
) -> DataFrame:
    """All similar corpus digests of every distinct valid request digest.

    ``index`` names the index to read; by default the report table's own.
    """
    return L.lookup_many(store.corpus_digests(spark, tables_dir, index), _probes(spark, tables_dir), strategy=strategy)


def lookup_sampled_probes(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Look up the digests of the first ``n`` index rows (by digest) in the whole corpus."""
    corpus = _corpus(spark, tables_dir)
    probe_set = take_probes(spark, tables_dir, n).select("digest").distinct()
    probes = corpus.join(F.broadcast(probe_set), "digest", "left_semi")  # at most n rows
    return L.lookup_many(corpus, probes)


def audit_one_digest_recall(spark: SparkSession, tables_dir: str, digest: str | None = None) -> DataFrame:
    """Compare the indexed single lookup with scoring the digest against every corpus digest."""
    d = _default_digest(spark, tables_dir, digest).strip(D.TRIM_CHARS)
    corpus = _corpus(spark, tables_dir)
    brute = L.score_pairs(
        corpus.select(F.col("digest").alias("corpus_digest"), F.lit(d).alias("probe_digest")), min_score=1
    )
    indexed = L.lookup_one(spark, corpus, d)
    return L.audit(indexed, brute, ["corpus_digest"])


def audit_recall_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the indexed batch lookup with scoring every corpus/request pair."""
    corpus, probes = _corpus(spark, tables_dir), _probes(spark, tables_dir)
    brute = L.brute_force_matches(corpus, probes)
    indexed = L.lookup_many(corpus, probes)
    return L.audit(indexed, brute, ["corpus_digest", "probe_digest"])


def _reports_per_digest(spark, tables_dir) -> DataFrame:
    """(digest, n_reports) over valid reports; partial aggregation absorbs the hot digest."""
    idx = store.corpus_index(spark, tables_dir).reports(spark)
    return idx.groupBy("digest").agg(F.count("*").alias("n_reports"))


def candidate_load_per_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request digest: candidates to score, actual matches, and reports behind the matches."""
    corpus, probes = _corpus(spark, tables_dir), _probes(spark, tables_dir)
    cands = (
        C.candidates_postings(corpus, probes, include_identical=True)
        .groupBy("probe_digest")
        .agg(F.count("*").alias("n_candidates"))
    )
    matches = L.lookup_many(corpus, probes)
    per_digest = _reports_per_digest(spark, tables_dir).withColumnRenamed("digest", "corpus_digest")
    hits = (
        matches.join(per_digest, "corpus_digest", "left")
        .groupBy("probe_digest")
        .agg(F.count("*").alias("n_matches"), F.sum(F.coalesce("n_reports", F.lit(0))).cast("bigint").alias("n_reports"))
    )
    base = probes.select(F.col("digest").alias("probe_digest"))
    return base.join(cands, "probe_digest", "left").join(hits, "probe_digest", "left").select(
        "probe_digest",
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
    )


def _text_postings(df: DataFrame, id_col: str) -> DataFrame:
    """(id, scale, substring) of distinct raw 7-character substrings, runs not collapsed.

    They take many times the room of the digests, which is all that a planner
    sees, so it is told not to gather them for a join.
    """
    bs, sig, dsig = D.parsed_parts("digest")
    parts = F.array(
        F.struct(bs.alias("scale"), F.array_distinct(D.text_grams(sig)).alias("g")),
        F.struct(D.double_scale(bs).alias("scale"), F.array_distinct(D.text_grams(dsig)).alias("g")),
    )
    return df.select(id_col, F.inline(parts)).select(id_col, "scale", F.explode("g").alias("gram")).hint("merge")


def text_index_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup through string 7-grams without run collapsing: its results and its misses."""
    corpus = I.distinct_digests(load(spark, tables_dir, "file_hashes"))
    probes = I.distinct_digests(load(spark, tables_dir, "lookup_requests"))
    return L.score_pairs(C.meeting_pairs(corpus, probes, _text_postings), min_score=1).select(*L.MATCH_COLUMNS)


def lookup_trusted_feeds(spark: SparkSession, tables_dir: str, min_trust: int = MIN_TRUST) -> DataFrame:
    """Lookups against the digests reported by feeds of trust level ``min_trust`` or more."""
    feeds = load(spark, tables_dir, "source_feeds").where(F.col("trust_level") >= min_trust).select("feed_id")
    reports = load(spark, tables_dir, "file_hashes").join(F.broadcast(feeds), "feed_id", "left_semi")
    trusted = I.distinct_digests(reports)
    corpus = _corpus(spark, tables_dir).join(trusted, "digest", "left_semi")
    return L.lookup_many(corpus, _probes(spark, tables_dir))


def match_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many matches (and identical matches) there are at each score."""
    return match_set(spark, tables_dir).groupBy("score").agg(
        F.count("*").alias("n_pairs"),
        F.sum(F.when(F.col("corpus_digest") == F.col("probe_digest"), 1).otherwise(0)).cast("bigint").alias("n_identical"),
    )


def top_k_matches_per_probe(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each request digest's ``k`` best corpus matches, ranked by score then digest."""
    ranked = top_k_per_group(
        match_set(spark, tables_dir),
        ["probe_digest"],
        [F.desc("score"), F.asc("corpus_digest")],
        k,
        salt_col="corpus_digest",
    )
    return ranked.select("probe_digest", F.col("rank").cast("int").alias("rank"), "corpus_digest", "score")


def _requests(spark, tables_dir) -> DataFrame:
    return I.dedupe_reports(load(spark, tables_dir, "lookup_requests"), "request_id")


def best_match_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its best match (or nulls), match count and whether it is in the corpus."""
    requests = _requests(spark, tables_dir).select(
        "request_id",
        F.when(D.digest_error("digest").isNull(), D.trim_digest("digest")).alias("probe_digest"),
    )
    best = match_set(spark, tables_dir).groupBy("probe_digest").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("corpus_digest").alias("d"))).alias("b"),
        F.count("*").alias("n_matches"),
    )
    in_corpus = _corpus(spark, tables_dir).select(F.col("digest").alias("probe_digest"), F.lit(True).alias("exact"))
    return (
        requests.join(best, "probe_digest", "left")
        .join(in_corpus, "probe_digest", "left")
        .select(
            "request_id",
            "probe_digest",
            F.col("b.d").alias("best_digest"),
            (-F.col("b.neg")).cast("int").alias("best_score"),
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
            F.coalesce("exact", F.lit(False)).alias("exact"),
        )
    )


def request_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request batch: requests, valid, matched, exact and the best score."""
    batches = _requests(spark, tables_dir).select("request_id", "batch_id")
    per_request = best_match_per_request(spark, tables_dir).join(batches, "request_id")
    return per_request.groupBy("batch_id").agg(
        F.count("*").alias("n_requests"),
        F.count("probe_digest").alias("n_valid"),
        F.sum(F.when(F.col("n_matches") > 0, 1).otherwise(0)).cast("bigint").alias("n_matched"),
        F.sum(F.when(F.col("exact"), 1).otherwise(0)).cast("bigint").alias("n_exact"),
        F.max("best_score").alias("max_score"),
    )


def request_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request batch: requests, those answered, and the mean, 95th percentile and longest wait in seconds.

    A request has waited until its first answer. The percentile is the
    smallest wait that at least 95% of the answered requests do not exceed.
    """
    first = load(spark, tables_dir, "answer_log").groupBy("request_id").agg(F.min("answered_at").alias("answered_at"))
    waits = _requests(spark, tables_dir).join(first, "request_id", "left").select(
        "batch_id", (F.unix_micros("answered_at") - F.unix_micros("requested_at")).alias("micros")
    )
    totals = waits.groupBy("batch_id").agg(
        F.count("*").alias("n_requests"),
        F.count("micros").alias("n_answered"),
        (F.avg("micros") / 1e6).alias("avg_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"),
    )
    place = F.row_number().over(Window.partitionBy("batch_id").orderBy("micros"))
    ranked = waits.where(F.col("micros").isNotNull()).withColumn("place", place)
    p95 = (
        ranked.join(totals.select("batch_id", "n_answered"), "batch_id")
        .where(F.col("place") * 100 >= F.col("n_answered") * 95)
        .groupBy("batch_id")
        .agg((F.min("micros") / 1e6).alias("p95_seconds"))
    )
    return totals.join(p95, "batch_id", "left").select(
        "batch_id", "n_requests", "n_answered", "avg_seconds", "p95_seconds", "max_seconds"
    )


def enrich_lookup_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the matching reports with file hash, feed and verdict."""
    requests = I.valid_only(_requests(spark, tables_dir).select("request_id", "digest")).withColumnRenamed(
        "digest", "probe_digest"
    )
    reports = R.valid_reports(store.clean_reports(spark, tables_dir)).select(
        "obs_id", F.col("digest").alias("corpus_digest"), "sha256", "feed_id", "verdict"
    )
    matched = requests.join(match_set(spark, tables_dir), "probe_digest")
    # Report rows of the hot digest are split across tasks by adaptive skew-join handling.
    return matched.join(reports, "corpus_digest").select(
        "request_id", "obs_id", "corpus_digest", "sha256", "feed_id", "verdict", "score"
    )


def _digest_labels(spark, tables_dir) -> DataFrame:
    """(digest, label): each labelled digest's most frequent family tag over its reports."""
    return R.digest_labels(store.clean_reports(spark, tables_dir))


def _attributed(matches: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """The family with the largest sum of scores among each probe's ``k`` most similar labelled digests."""
    neighbours = matches.join(labels.withColumnRenamed("digest", "corpus_digest"), "corpus_digest")
    kept = top_k_per_group(neighbours, ["probe_digest"], [F.desc("score"), F.asc("corpus_digest")], k, "corpus_digest")
    votes = kept.groupBy("probe_digest", "label").agg(F.sum("score").alias("support"), F.count("*").alias("n"))
    best = votes.groupBy("probe_digest").agg(
        F.min(F.struct((-F.col("support")).alias("neg"), F.col("label").alias("l"))).alias("b"),
        F.sum("n").alias("n_neighbors"),
    )
    return best.select(
        "probe_digest",
        F.col("b.l").alias("family_tag"),
        (-F.col("b.neg")).cast("bigint").alias("support"),
        F.col("n_neighbors").cast("int").alias("n_neighbors"),
    )


def family_attribution_knn(spark: SparkSession, tables_dir: str, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """Predict each request digest's family from its ``k`` most similar labelled corpus digests."""
    return _attributed(match_set(spark, tables_dir), _digest_labels(spark, tables_dir), k)


def family_attribution_backtest(
    spark: SparkSession, tables_dir: str, at: dt.datetime = BACKTEST_AT, k: int = KNN_NEIGHBOURS
) -> DataFrame:
    """How often attribution would have named the right family for digests that arrived from ``at`` on.

    Only reports ingested before ``at`` serve as evidence, so later ones never
    change a prediction. One row per family that is the label or the
    prediction of such a digest, with precision and recall (null where there
    is nothing to divide by).
    """
    clean = R.valid_reports(store.clean_reports(spark, tables_dir))
    earlier = clean.where(F.col("ingested_at") < F.lit(at))
    known = materialize(R.digest_labels(earlier))
    arrived = materialize(R.digest_labels(clean).join(earlier.select("digest"), "digest", "left_anti"))
    corpus = _corpus(spark, tables_dir)
    matches = L.lookup_many(corpus.join(known, "digest", "left_semi"), corpus.join(arrived, "digest", "left_semi"))
    predicted = _attributed(matches, known, k).select(F.col("probe_digest").alias("digest"), F.col("family_tag").alias("predicted"))
    counts = arrived.join(predicted, "digest", "left").groupBy("label", "predicted").agg(F.count("*").alias("n"))
    zero, n = F.lit(0).cast("bigint"), F.col("n")
    right = F.when(F.col("label") == F.col("predicted"), n).otherwise(zero)
    sides = F.array(
        F.struct(F.col("label").alias("family_tag"), n.alias("test"), zero.alias("told"), right.alias("right")),
        F.struct(F.col("predicted").alias("family_tag"), zero.alias("test"), n.alias("told"), zero.alias("right")),
    )
    totals = counts.select(F.inline(sides)).where(F.col("family_tag").isNotNull()).groupBy("family_tag").agg(
        F.sum("test").alias("n_test"), F.sum("told").alias("n_predicted"), F.sum("right").alias("n_correct")
    )
    return totals.select(
        "*",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_test").alias("recall"),
    )


def sample_corpus_probes(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Look up a random ``fraction`` of the distinct corpus digests in the whole corpus.

    Each digest is chosen independently by a seeded hash of the digest, so
    the sample is repeatable and needs no pass over the data to draw.
    """
    corpus = _corpus(spark, tables_dir)
    buckets = 1 << 30
    chosen = corpus.where(F.pmod(F.xxhash64(F.lit(seed), "digest"), F.lit(buckets)) < int(fraction * buckets))
    return L.lookup_many(corpus, chosen)


def _watch_entries(spark, tables_dir) -> DataFrame:
    return R.watch_entries(load(spark, tables_dir, "watchlist"))


def lookup_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus digests similar to each active watchlist entry."""
    entries = _watch_entries(spark, tables_dir)
    probes = I.digest_index(entries)
    matches = L.lookup_many(_corpus(spark, tables_dir), probes)
    return entries.select("watch_id", F.col("digest").alias("probe_digest")).join(matches, "probe_digest").select(
        "watch_id", "corpus_digest", "score"
    )


def watchlist_hits_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active watchlist entry and feed: matching reports, distinct files and the best score."""
    hits = lookup_watchlist(spark, tables_dir)
    clean = R.valid_reports(store.clean_reports(spark, tables_dir))
    # Reports reduced to (digest, feed, file) first: the hot digest becomes a few rows.
    per_file = clean.groupBy(F.col("digest").alias("corpus_digest"), "feed_id", "sha256").agg(
        F.count("*").alias("n_obs")
    )
    joined = hits.join(per_file, "corpus_digest")
    agg = joined.groupBy("watch_id", "feed_id").agg(
        F.sum("n_obs").cast("bigint").alias("n_reports"),
        F.countDistinct("sha256").alias("n_files"),
        F.max("score").alias("max_score"),
    )
    feeds = F.broadcast(load(spark, tables_dir, "source_feeds").select("feed_id", "feed_name"))
    return agg.join(feeds, "feed_id", "left").select(
        "watch_id", "feed_id", "feed_name", "n_reports", "n_files", "max_score"
    )
