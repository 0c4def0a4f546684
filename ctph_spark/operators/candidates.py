"""Candidate pairs: corpus and probe digests that share a 7-gram at the same scale.

The signature sits at scale = block size and the double signature at
scale = 2 x block size. The three block-size cases (equal, corpus twice the
probe, corpus half the probe) are all the single rule "share a gram at the
same scale", so one equi-join on (scale, gram) finds every candidate.

The probes' postings are stored before they are joined. A planner that only
sees the request table expects a few megabytes where each digest becomes dozens
of postings, and would gather them all in one process. Their files tell little
either, since postings take many times that room in memory, so they are counted.
Few postings are broadcast, and many are shuffled with the corpus on (scale,
gram), where adaptive execution splits hot keys. The probes' digests are stored
for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctph_spark.operators.index import postings
from ctph_spark.session import work_dir
from ctph_spark.sources import sinks

#: Postings of probes from which on they are not gathered for the join; each takes some 140 bytes there.
MANY_POSTINGS = 250_000


def meeting_pairs(corpus: DataFrame, probes: DataFrame, expand: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Distinct (corpus_digest, probe_digest) pairs with a common (scale, gram).

    ``expand`` turns rows of distinct digests and the name of their id column
    into (id, scale, gram). Postings carry 64-bit hashes of the digests, which
    are named once for each pair.
    """
    ids = F.xxhash64("digest")
    spark = probes.sparkSession
    folder = work_dir(spark, "probe-postings")
    names = probes.select(ids.alias("probe_id"), F.col("digest").alias("probe_digest"))
    names = sinks.read_table(spark, sinks.save_table(names, f"{folder}/digests"))
    wanted = expand(probes.withColumn("probe_id", ids), "probe_id")
    wanted = sinks.read_table(spark, sinks.save_table(wanted, f"{folder}/postings"))
    if wanted.count() >= MANY_POSTINGS:
        wanted = wanted.hint("merge")
    met = expand(corpus.withColumn("corpus_id", ids), "corpus_id").join(wanted, ["scale", "gram"])
    return (
        met.select("corpus_id", "probe_id")
        .distinct()
        .join(names, "probe_id")
        .join(corpus.select(ids.alias("corpus_id"), F.col("digest").alias("corpus_digest")), "corpus_id")
        .select("corpus_digest", "probe_digest")
    )


def candidates_postings(corpus_index: DataFrame, probe_index: DataFrame, include_identical: bool = False) -> DataFrame:
    """Distinct (corpus_digest, probe_digest) pairs sharing a gram at the same scale.

    Both inputs are digest indexes (digest, block_size, grams, double_grams)
    of distinct digests. Identical digests are dropped unless
    ``include_identical``.
    """
    pairs = meeting_pairs(corpus_index, probe_index, postings)
    return pairs if include_identical else pairs.where(F.col("corpus_digest") != F.col("probe_digest"))


def _scaled_parts(index: DataFrame, prefix: str) -> DataFrame:
    """Two rows per digest: its signature grams at block size, double grams at twice it."""
    from ctph_spark.functions import digest as D

    parts = F.array(
        F.struct(F.col("block_size").alias("scale"), F.col("grams").alias("g")),
        F.struct(D.double_scale("block_size").alias("scale"), F.col("double_grams").alias("g")),
    )
    return (
        index.select(F.col("digest").alias(f"{prefix}_digest"), F.inline(parts))
        .where(F.col("scale").isNotNull() & (F.size("g") > 0))
        .withColumnRenamed("g", f"{prefix}_grams")
    )


def candidates_overlap(corpus_index: DataFrame, probe_index: DataFrame, include_identical: bool = True) -> DataFrame:
    """The same candidate pairs found by joining on scale and testing array overlap.

    Each corpus part meets every probe part at its scale and keeps the pair
    when the gram arrays intersect. This suits few probes, since it compares
    all parts at a scale; the result is that of the postings join.
    """
    probe_parts = _scaled_parts(probe_index, "probe")
    corpus_parts = _scaled_parts(corpus_index, "corpus")
    pairs = (
        corpus_parts.join(probe_parts, "scale")
        .where(F.arrays_overlap("corpus_grams", "probe_grams"))
        .select("corpus_digest", "probe_digest")
    )
    if not include_identical:
        pairs = pairs.where(F.col("corpus_digest") != F.col("probe_digest"))
    return pairs.distinct()
