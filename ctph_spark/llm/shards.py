"""Put documents into a fixed number of shards of nearly equal bytes.

Equal texts always share a shard. Texts are dealt to ``atoms`` groups by a
hash, so a group holds all copies of its texts, and the table of group sizes
has a fixed length whatever the corpus holds. Over the groups in hash order
the smallest capacity that lets them fit the shards is found by binary
search; each try is checked greedily. The shards are cut there. A group
larger than an even share, such as one text that makes up a third of the
corpus, gets a shard for itself first, since no cut could divide it.

Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.common import ranked, stored, table


def _greedy_end(sums: list[int], start: int, capacity: int) -> int:
    """The furthest end of a shard that starts at ``start`` and holds at most ``capacity``."""
    return bisect_right(sums, sums[start] + capacity) - 1


def _fits(sums: list[int], start: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        start = _greedy_end(sums, start, capacity)
    return start == len(sums) - 1


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` runs of consecutive ``sizes`` whose largest sum is as small as can be.

    After each cut the rest is solved anew for the shards that are left, so
    the later shards are as even as the first. Trailing shards may be empty
    when there are fewer sizes than shards.
    """
    sums = [0, *accumulate(sizes)]
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        rest = sums[-1] - sums[start]
        low, high = max(-(-rest // left), max(sizes[start:], default=0)), rest
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if _fits(sums, start, left, middle) else (middle + 1, high)
        start = _greedy_end(sums, start, high)
        cuts.append(start)
    return cuts


def oversized(sizes: dict[int, int], shards: int) -> list[int]:
    """Groups larger than an even share of what the other shards would hold, largest first."""
    alone: list[int] = []
    rest = sum(sizes.values())
    for atom, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if shards - len(alone) <= 1 or size * (shards - len(alone)) <= rest:
            break
        alone.append(atom)
        rest -= size
    return alone


def assign_shards(docs: DataFrame, shards: int = 16, atoms: int = 65536) -> DataFrame:
    """One row per document: size, checksum, shard and its place in the shard.

    A document's size is the UTF-8 length of its text plus 1; a null text
    counts as empty. Repeated rows each get their own place. An empty table
    gives an empty result. Other columns of ``docs`` are not looked at.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            "doc_id",
            (F.length(raw).cast("bigint") + 1).alias("size"),
            F.crc32(raw).alias("text_crc32"),
            F.pmod(F.xxhash64(raw), F.lit(atoms)).cast("int").alias("atom"),
            F.xxhash64("doc_id", F.crc32(raw)).alias("mix"),
        ),
        "shards",
    )
    sizes = {r.atom: r.size for r in rows.groupBy("atom").agg(F.sum("size").alias("size")).collect()}
    alone = oversized(sizes, shards)
    others = sorted(a for a in sizes if a not in set(alone))
    cuts = minimax_cuts([sizes[a] for a in others], shards - len(alone))
    shard = F.lit(len(alone))
    for end in cuts[:-1]:
        if end < len(others):
            shard = shard + (F.col("atom") >= others[end]).cast("int")
    for n, atom in enumerate(alone):
        shard = F.when(F.col("atom") == atom, n).otherwise(shard)
    return ranked(rows.withColumn("shard", shard.cast("int")), ["shard"], "mix", "slot").drop("atom", "mix")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
