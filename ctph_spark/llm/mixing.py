"""Mix sources to target weights, counted in words.

Every source gets a share of the mix by its weight, up to a multiple of its
own size; what a source cannot give is shared again among the others. Inside
a source, whole passes over its documents come first. The budget that is left
is fitted to the source's table of document lengths: an even share of each
length, then a bounded-knapsack dynamic program over the last few thousand
words, which mostly meets the budget to the word. Which documents of a length
are taken follows a seeded hash, so reruns agree.

Only the table of lengths of one source meets in one task: a row per distinct
length, however many documents there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctph_spark.llm.common import WORD, ranked, same, stored, table

WEIGHTS = (5, 2, 1)
#: Words of a source's budget that the dynamic program fits.
FITTED_WORDS = 4096


def knapsack(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many items of each length to take so that their sum comes closest to ``budget`` from below.

    Reachable sums are the bits of one integer. A count is split into powers
    of two, so an item is a shift; the items are undone backwards from the
    best sum.
    """
    taken = [0] * len(lengths)
    reach, mask, steps = 1, (1 << (budget + 1)) - 1, []
    for i, (length, count) in enumerate(zip(lengths, counts, strict=True)):
        part = 1
        count = min(count, budget // length) if length > 0 else 0
        while count > 0 and not reach >> budget & 1:
            part = min(part, count)
            steps.append((i, part, reach))
            reach |= reach << (part * length) & mask
            count, part = count - part, part * 2
    rest = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> rest & 1:
            taken[i] += part
            rest -= part * lengths[i]
    return taken


def fit_budget(lengths: list[int], counts: list[int], budget: int, fitted: int = FITTED_WORDS) -> list[int]:
    """How many documents of each length (ascending) to take for ``budget`` words."""
    total = sum(n * c for n, c in zip(lengths, counts, strict=True))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    rest = budget - sum(n * t for n, t in zip(lengths, taken, strict=True))
    for i in range(len(lengths) - 1, -1, -1):
        if lengths[i] > 0 and rest > fitted:
            more = min(counts[i] - taken[i], (rest - fitted) // lengths[i])
            taken[i] += more
            rest -= more * lengths[i]
    more = knapsack(lengths, [c - t for c, t in zip(counts, taken, strict=True)], rest)
    return [t + m for t, m in zip(taken, more, strict=True)]


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to (source, source_size): the words the mix should take from each source.

    A source is full when even the level at which it fills up needs no more
    than the budget; the others share what is left by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), rank.cast("int")))
    cap = F.col("source_size") * most
    weighed = weighed.withColumn("cap", cap).withColumn("fills_at", cap / F.col("weight"))
    everything = Window.partitionBy()
    lower = Window.orderBy("fills_at").rangeBetween(Window.unboundedPreceding, 0)
    needed = F.sum("cap").over(lower) + F.col("fills_at") * (
        F.sum("weight").over(everything) - F.sum("weight").over(lower)
    )
    marked = weighed.withColumn("budget", F.sum("source_size").over(everything) * share).withColumn(
        "full", needed <= F.col("budget")
    )
    full = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return marked.withColumn(
        "target", F.when(F.col("full"), F.col("cap")).otherwise((F.col("budget") - full) * F.col("weight") / open_weight)
    ).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS, seed: int = 7
) -> DataFrame:
    """(doc_id, source, size, mix, source_size, target, copies): how often the mix takes each document.

    Sources in code-point order, null last, have the ``weights`` in turn. The
    mix has ``share`` times the words of ``docs``; no source gives more than
    ``most`` times its size. A null or empty text has size 0 and changes no
    sum. An empty table gives an empty result. Equal rows count one by one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = stored(
        docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("mix")), "mixing"
    )
    lengths = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, share, most, weights)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")
        size, target = int(part["source_size"].iloc[0]), float(part["target"].iloc[0])
        passes = int(target // size) if size else 0
        extra = fit_budget(part["size"].tolist(), part["n"].tolist(), round(target) - passes * size) if size else 0
        return part.assign(passes=passes, extra=extra)

    known = lengths.join(targets, same(lengths, targets, ["source"])).drop(targets.source)
    plan = known.groupBy("source").applyInPandas(
        fit, "source string, size bigint, n bigint, source_size bigint, target double, passes bigint, extra bigint"
    )
    placed = ranked(rows, ["source", "size"], "mix", "place")
    return placed.join(plan, same(placed, plan, ["source", "size"])).select(
        "doc_id",
        placed.source,
        placed.size,
        "source_size",
        "target",
        (F.col("passes") + (F.col("place") < F.col("extra")).cast("bigint")).alias("copies"),
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
