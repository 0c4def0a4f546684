"""Gram-key skew: exact top keys and an approximate heavy-hitter scan.

Hot (scale, gram) keys decide the cost of the candidate join: a key posted
by n digests produces n(n-1)/2 pairs. These jobs find them so that lookups
can be planned (broadcast, salting, or adaptive skew splitting).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctph_spark.operators.index import postings

# Hash-sampling resolution: digests are kept when their hash bucket falls below rate * 2^20.
_BUCKETS = 1 << 20


def key_counts(digest_index: DataFrame) -> DataFrame:
    """(scale, gram, n_digests) over distinct digests; each digest posts a key at most once."""
    return (
        postings(digest_index)
        .groupBy("scale", "gram")
        .agg(F.count("*").alias("n_digests"))
    )


def gram_skew_profile(digest_index: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most shared keys with their pair load, ranked 1..top."""
    best = key_counts(digest_index).orderBy(F.desc("n_digests"), "scale", "gram").limit(top)
    # The window runs over at most ``top`` rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n_digests"), "scale", "gram"))
    return best.select(
        rank.cast("int").alias("rank"),
        "scale",
        "gram",
        "n_digests",
        F.expr("n_digests * (n_digests - 1) div 2").alias("pair_load"),
    )


def approx_hot_grams(digest_index: DataFrame, share: float = 0.001, rate: float = 1.0) -> DataFrame:
    """Keys posted by at least ``share`` of the distinct digests, with estimated counts.

    Digests are sampled by their hash at ``rate`` and counts scaled up; at the
    default rate all digests are counted. Keys whose estimate reaches 0.75 x
    threshold are kept, which leaves room for the error of a sample: with
    about 3600 sampled digests at half the threshold, 10% are six standard
    errors.
    """
    least = 0.75 * share * digest_index.count()
    cut = math.ceil(rate * _BUCKETS)
    sampled = digest_index.where(F.pmod(F.xxhash64("digest"), F.lit(_BUCKETS)) < cut)
    counts = key_counts(sampled).select("scale", "gram", (F.col("n_digests") * F.lit(_BUCKETS / cut)).alias("est_digests"))
    return counts.where(F.col("est_digests") >= least)
