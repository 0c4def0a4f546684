"""Greedy maximum coverage over a table of who catches what."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctph_spark.session import materialize


def greedy_coverage(catches: DataFrame, weights: DataFrame, k: int) -> list[tuple[int, int]]:
    """(candidate, new weight) of up to ``k`` choices, each the one that adds the most weight not yet caught.

    ``catches`` holds distinct integer pairs (candidate, item), ``weights`` the
    weight of each item, at least 1. Ties go to the smaller candidate. Choosing
    stops early when everything is caught.

    A choice changes the sums only of candidates that share an item with it, so
    each round subtracts those and never adds up the whole table again. Sums are
    kept in memory, and every tenth round in the shared checkpoint folder.
    """
    rows = materialize(catches.join(weights, "item"))
    sums = materialize(rows.groupBy("candidate").agg(F.sum("weight").alias("total")))
    chosen: list[tuple[int, int]] = []
    held: list[DataFrame] = []
    while len(chosen) < k:
        best = sums.orderBy(F.desc("total"), "candidate").first()
        if best is None or best.total == 0:
            break
        before = [c for c, _ in chosen]
        chosen.append((best.candidate, best.total))
        new = rows.where(F.col("candidate") == best.candidate).select("item")
        if before:
            new = new.join(rows.where(F.col("candidate").isin(before)).select("item"), "item", "left_anti")
        lost = rows.join(new, "item", "left_semi").groupBy("candidate").agg(F.sum("weight").alias("lost"))
        left = sums.join(lost, "candidate", "left").select("candidate", (F.col("total") - F.coalesce("lost", F.lit(0))).alias("total"))
        sums = materialize(left) if len(chosen) % 10 == 0 else left.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(sums)
    for kept in held:
        kept.unpersist()
    return chosen
