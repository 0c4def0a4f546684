"""Similarity pairs within one digest set (corpus against itself, blobs, documents)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctph_spark.operators.index import postings
from ctph_spark.operators.lookup import _gramless_keys, score_pairs


def self_pairs(index: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Unordered pairs of different digests with score >= 1: (digest_a, digest_b, score), a < b.

    ``facts`` (digest and further columns, one row a digest) are carried along
    with the digests: each column comes back twice, ending in ``_a`` and ``_b``.
    """
    return _pairs(index, facts, None, 1)


def salted_self_pairs(index: DataFrame, hot_from: int, shares: int) -> DataFrame:
    """The same pairs, with the work of hot keys divided.

    A (scale, gram) key carried by ``hot_from`` digests or more is joined in
    ``shares`` parts, or a few more: see :func:`_divided`.
    """
    return _pairs(index, None, hot_from, shares)


def _members(index: DataFrame, hot_from: int | None) -> DataFrame:
    """(id, hub, own, earlier): each digest's place in the groups where pairs are formed.

    The hub of a (scale, gram) key is the smallest id among the digests that
    carry it. Near-copies share dozens of keys but few hubs, so they meet a few
    times instead of once for each key. ``own`` holds the digest's keys with
    this hub and ``earlier`` those with smaller hubs: a pair belongs to the
    first hub that its common keys have. Hot keys have hubs of their own, which
    come first: their members are copied, so they should carry few earlier keys.
    """
    keys = postings(index.withColumn("id", F.xxhash64("digest")), digest_col="id").select(
        "id", F.xxhash64("scale", "gram").alias("key")
    )
    carriers = Window.partitionBy("key")
    n = F.count(F.lit(1)).over(carriers)
    hot = F.lit(False) if hot_from is None else F.col("n") >= hot_from
    shared = keys.withColumns({"n": n, "least": F.min("id").over(carriers)}).where("n > 1")
    held = shared.groupBy("id").agg(F.collect_list(F.struct(F.struct((~hot).alias("cold"), "least").alias("hub"), "key")).alias("keys"))
    hubs = held.select("id", "keys", F.explode(F.array_distinct("keys.hub")).alias("hub"))
    return hubs.select(
        "id",
        "hub",
        F.filter("keys", lambda k: k.hub == F.col("hub")).key.alias("own"),
        F.filter("keys", lambda k: k.hub < F.col("hub")).key.alias("earlier"),
    )


def _divided(members: DataFrame, shares: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join of ``members``, with the work of each hot hub dealt to a square of cells.

    The square has ``shares`` cells or a few more. A digest stands in one row of
    it on the left and in one column on the right, so every pair meets in
    exactly one cell, and a digest is copied once for each cell of a line only.
    """
    lines = F.when(F.col("hub.cold"), 1).otherwise(math.isqrt(shares - 1) + 1)
    own, each = F.pmod("id", lines).cast("int"), F.explode(F.sequence(F.lit(0), lines - 1))
    return members.select("*", own.alias("row"), each.alias("column")), members.select("*", own.alias("column"), each.alias("row"))


def _pairs(index: DataFrame, facts: DataFrame | None, hot_from: int | None, shares: int) -> DataFrame:
    """Form, score and name the pairs, and add the equal digests without grams.

    Keys and digests are hashed to 64 bits here. Equal hashes can only add
    candidates, which the exact score then rejects; no pair is lost.
    """
    named = index.select("digest") if facts is None else index.select("digest").join(facts, "digest", "left")
    extra = [c for c in named.columns if c != "digest"]
    members = named.withColumn("id", F.xxhash64("digest")).join(_members(index, hot_from), "id")

    def side(df: DataFrame, end: str, *rest) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{c}_{end}") for c in ("digest", *extra)], *rest)

    place = ["hub"]
    left, right = members, members
    if hot_from is not None:
        place = ["hub", "row", "column"]
        left, right = _divided(members, shares)
    met = side(left, "a", *place, F.col("own").alias("oa"), F.col("earlier").alias("ea")).join(
        side(right, "b", *place, F.col("own").alias("ob"), F.col("earlier").alias("eb")), place
    )
    once = (F.col("digest_a") < F.col("digest_b")) & F.arrays_overlap("oa", "ob") & ~F.arrays_overlap("ea", "eb")
    columns = ["digest_a", "digest_b", "score", *[f"{c}_{end}" for c in extra for end in "ab"]]
    scored = score_pairs(met.where(once).drop(*place, "oa", "ob", "ea", "eb"), "digest_a", "digest_b", min_score=1)
    equal = (
        _gramless_keys(index, "digest_a")
        .join(_gramless_keys(index, "digest_b"), ["k_bs", "k_sig", "k_dsig"])
        .where(F.col("digest_a") < F.col("digest_b"))
        .select("digest_a", "digest_b", F.lit(100).alias("score"))
    )
    if extra:
        equal = equal.join(side(named, "a"), "digest_a").join(side(named, "b"), "digest_b")
    return scored.select(*columns).unionByName(equal.select(*columns))


def both_directions(pairs: DataFrame) -> DataFrame:
    """(digest, other, score) with each unordered pair in both directions.

    Facts carried as ``x_a`` and ``x_b`` become ``x`` and ``other_x``.
    """
    extra = [c[:-2] for c in pairs.columns if c.endswith("_a") and c != "digest_a"]

    def seen_from(a: str, b: str):
        facts = [F.col(f"{c}_{end}").alias(name) for c in extra for end, name in ((a, c), (b, f"other_{c}"))]
        return F.struct(F.col(f"digest_{a}").alias("digest"), F.col(f"digest_{b}").alias("other"), "score", *facts)

    return pairs.select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))


def entity_pairs(entities: DataFrame, id_col: str, pairs: DataFrame) -> DataFrame:
    """Pairs of different entities whose digests match, (id_a < id_b, score).

    ``entities`` holds (id_col, digest); ``pairs`` are the digest pairs
    (digest_a < digest_b) with scores. Entities that share one digest score
    100 with each other. Entities are joined to digest pairs by digest, so
    the output grows with the matches, not with all entity pairs.
    """
    e = entities.select(F.col(id_col).alias("id"), "digest")
    ea = e.select(F.col("id").alias("i1"), F.col("digest").alias("digest_a"))
    eb = e.select(F.col("id").alias("i2"), F.col("digest").alias("digest_b"))
    across = pairs.join(ea, "digest_a").join(eb, "digest_b").select(
        F.least("i1", "i2").alias("id_a"), F.greatest("i1", "i2").alias("id_b"), "score"
    )
    same = (
        ea.join(eb, F.col("digest_a") == F.col("digest_b"))
        .where(F.col("i1") < F.col("i2"))
        .select(F.col("i1").alias("id_a"), F.col("i2").alias("id_b"), F.lit(100).alias("score"))
    )
    return across.unionByName(same)
