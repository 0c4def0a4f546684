"""Scoring and lookups: which corpus digests are similar to each probe digest.

A pair can score above 0 only when the two digests share a 7-gram at a
common scale, or when they are equal after run collapsing (score 100). So
the match set is the scored candidate pairs plus the equal-after-collapsing
pairs of digests that have no gram at all; nothing else needs scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D
from ctph_spark.functions.score import similarity
from ctph_spark.operators.candidates import candidates_overlap, candidates_postings

MATCH_COLUMNS = ("corpus_digest", "probe_digest", "score")


def score_pairs(pairs: DataFrame, a: str = "corpus_digest", b: str = "probe_digest", min_score: int = 0) -> DataFrame:
    """Add the 0-100 ``score`` of each pair; keep scores of at least ``min_score``."""
    scored = pairs.withColumn("score", similarity(a, b))
    return scored.where(F.col("score") >= min_score) if min_score > 0 else scored


def _gramless_keys(index: DataFrame, name: str) -> DataFrame:
    """Digests without any gram, keyed by block size and collapsed signatures.

    A digest has no gram exactly when both collapsed signatures are shorter
    than seven characters. Testing that on the digest string, rather than
    on the gram arrays, keeps the filter cheap wherever the optimizer
    pushes it (down to the scan, before the arrays are built).
    """
    bs, sig, dsig = D.parsed_parts("digest")
    csig, cdsig = D.collapse_runs(sig), D.collapse_runs(dsig)
    gramless = (F.length(csig) < D.GRAM_WIDTH) & (F.length(cdsig) < D.GRAM_WIDTH)
    return index.select("digest").where(gramless).select(
        F.col("digest").alias(name), bs.alias("k_bs"), csig.alias("k_sig"), cdsig.alias("k_dsig")
    )


def gramless_equal_pairs(corpus_index: DataFrame, probe_index: DataFrame) -> DataFrame:
    """Pairs of gramless digests equal after run collapsing: they score 100 without sharing a gram."""
    keys = ["k_bs", "k_sig", "k_dsig"]
    return (
        _gramless_keys(corpus_index, "corpus_digest")
        .join(_gramless_keys(probe_index, "probe_digest"), keys)
        .select("corpus_digest", "probe_digest", F.lit(100).alias("score"))
    )


def lookup_many(
    corpus_index: DataFrame,
    probe_index: DataFrame,
    min_score: int = 1,
    include_identical: bool = True,
    strategy: str = "postings",
) -> DataFrame:
    """The match set: (corpus_digest, probe_digest, score) with score >= ``min_score``.

    Both inputs are digest indexes of distinct digests. ``strategy`` picks
    the candidate join: "postings" (equi-join on scale and gram, the
    default) or "overlap" (join on scale, test array overlap; for small
    probe sets).
    """
    if strategy == "postings":
        cands = candidates_postings(corpus_index, probe_index, include_identical=True)
    elif strategy == "overlap":
        cands = candidates_overlap(corpus_index, probe_index, include_identical=True)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    scored = score_pairs(cands, min_score=max(min_score, 1))
    matches = scored.unionByName(gramless_equal_pairs(corpus_index, probe_index))
    if not include_identical:
        matches = matches.where(F.col("corpus_digest") != F.col("probe_digest"))
    return matches.select(*MATCH_COLUMNS)


def probe_index_of(spark, digest: str) -> DataFrame:
    """One-row digest index of a literal digest; fails naming it when it is invalid."""
    from ctph_spark.operators.index import add_grams

    raw = spark.createDataFrame([(digest,)], "digest string")
    err = raw.select(D.digest_error("digest").alias("e")).first()["e"]
    if err is not None:
        raise ValueError(f"invalid digest {digest!r}: {err}")
    return add_grams(raw.select(D.trim_digest("digest").alias("digest"))).select(
        "digest", "block_size", "grams", "double_grams"
    )


def lookup_one(spark, corpus_index: DataFrame, digest: str) -> DataFrame:
    """Corpus digests similar to one literal digest, with their scores.

    The corpus is first cut to the block sizes that can match (half, equal,
    double the probe's). The stored index keeps equal block sizes together, so
    the scan skips the row groups without them.
    """
    probe = probe_index_of(spark, digest)
    b = int(digest.strip(D.TRIM_CHARS).split(":")[0])
    sizes = [b, 2 * b] + ([b // 2] if b % 2 == 0 else [])
    near = corpus_index.where(F.col("block_size").isin([s for s in sizes if s < 2**63]))
    return lookup_many(near, probe)


def audit(indexed: DataFrame, brute: DataFrame, keys: list[str]) -> DataFrame:
    """Label every pair of either result: both, missed (brute force only) or extra."""
    b = brute.select(*keys, F.col("score").alias("b_score"), F.lit(True).alias("in_b"))
    i = indexed.select(*keys, F.lit(True).alias("in_i"))
    return b.join(i, keys, "full_outer").select(
        *keys,
        F.col("b_score").alias("score"),
        F.when(F.col("in_b") & F.col("in_i"), "both").when(F.col("in_b"), "missed").otherwise("extra").alias("status"),
    )


def brute_force_matches(corpus_index: DataFrame, probe_index: DataFrame) -> DataFrame:
    """Score every corpus/probe pair that the score rule does not zero outright.

    Rule 1 of the score gives 0 to block sizes that are neither equal nor a
    factor of two apart, so only those three equi-joins on block size are
    scored; within them every pair is scored, with no gram filter.
    """
    c = corpus_index.select(F.col("digest").alias("corpus_digest"), F.col("block_size").alias("cb"))
    p = probe_index.select(F.col("digest").alias("probe_digest"), F.col("block_size").alias("pb"))
    same = c.join(p, F.col("cb") == F.col("pb"))
    corpus_double = c.join(p, F.col("cb") == D.double_scale("pb"))
    corpus_half = c.join(p, D.double_scale("cb") == F.col("pb"))
    pairs = same.unionByName(corpus_double).unionByName(corpus_half).select("corpus_digest", "probe_digest")
    return score_pairs(pairs, min_score=1)
