"""Helpers that the corpus operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctph_spark.session import work_dir

#: A word: a longest run of characters that are neither a space nor an ASCII control space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Later steps then reuse the rows instead of computing them again, and the
    loss of an executor costs none of them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Join condition on equal columns, where null equals null."""
    return reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[n]) for n in names])


def looked_up(rows: DataFrame, found: DataFrame, on: list[str], counts: DataFrame | None = None, share: int = 1000) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row for each value of ``on``.

    A first key that more than one in ``share`` rows has is joined where its
    rows are, so no task gets all of them; there are fewer than ``share`` such
    keys. ``rows`` is read several times, so it should be stored. ``counts``
    (key, count) saves counting the first keys anew.
    """
    least = rows.count() // share
    counts = rows.groupBy(on[0]).count() if counts is None else counts
    common = counts.where(F.col("count") > least)
    often = F.coalesce(F.col(on[0]).isin([r[0] for r in common.collect()]), F.lit(False))
    near = rows.where(often).join(F.broadcast(found.where(often)), on, "left")
    return near.unionByName(rows.where(~often).join(found, on, "left"))


def ranked(df: DataFrame, by: list[str], order: str, name: str, cells: int = 1024) -> DataFrame:
    """Add each row's place, from 0 and without gaps, among the rows with equal ``by``.

    ``order`` is a column of evenly spread 64-bit hashes; rows stand in the
    order of its unsigned value. A group of any size is numbered in ``cells``
    slices of the hash range: each slice is sorted by itself and starts where
    the slices before it end, so no task has to hold a whole group.
    """
    slot = df.withColumn("_cell", F.shiftrightunsigned(F.col(order), 64 - (cells - 1).bit_length()))
    keys = [*by, "_cell"]
    before = Window.partitionBy(*by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slot.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    local = slot.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    out = local.join(starts, same(local, starts, keys))
    return out.select(*[local[c] for c in df.columns], (F.col("_start") + F.col("_row")).alias(name))
