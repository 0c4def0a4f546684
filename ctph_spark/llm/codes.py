"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four 16-bit segments, each with its own index. If
two codes differ in fewer than 4 (r + 1) bits, one of their segments differs
in at most r bits. So all segment values within radius r of a query's are
looked up, for r = 0, 1, 2 ..., and a query leaves once its k-th distance is
below 4 (r + 1): nothing nearer can be missing. Most queries end after a few
small radii, while the index holds all rows.

Only segment values that some row has are looked up: a bitmap of those values,
whose size is fixed, tells which lie at the radius. Each radius is one equi-join
on (segment, value). A pair is kept only at the radius and segment where it
first meets, so it is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ctph_spark.llm.common import stored, table

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS


@cache
def _directions(length: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((BITS, length))


@F.pandas_udf(LongType())
def sign_code(vectors: pd.Series) -> pd.Series:
    """The signs of a vector's components as the bits of an integer; null for null or unusable vectors.

    A vector of more than 64 components is first turned onto 64 fixed random
    directions, so that all of them count.
    """

    def code(v):
        if v is None or len(v) == 0:
            return None
        x = np.asarray(v, dtype="float64")
        if not np.isfinite(x).all():
            return None
        if len(x) > BITS:
            x = _directions(len(x)) @ x
        bits = np.zeros(BITS, dtype=np.uint8)
        bits[: len(x)] = x > 0
        return int(np.packbits(bits).view(">i8")[0])

    return pd.Series([code(v) for v in vectors], dtype="Int64")


def _segment(code: Column, n: int) -> Column:
    return F.shiftrightunsigned(code, n * WIDTH).bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("int")


def _segments(df: DataFrame) -> DataFrame:
    """One row per segment of the column ``code``."""
    parts = F.array(*[F.struct(F.lit(n).alias("segment"), _segment(F.col("code"), n).alias("value")) for n in range(SEGMENTS)])
    return df.select("*", F.explode(parts).alias("_s")).select(*df.columns, "_s.segment", "_s.value")


def _occupied(index: DataFrame) -> list[np.ndarray]:
    """The values that occur in each segment, 65,536 at most."""
    packed = index.groupBy("segment").agg(F.collect_set("value").alias("values"))
    found = {r.segment: np.array(r["values"], np.uint16) for r in packed.collect()}
    return [found.get(n, np.zeros(0, np.uint16)) for n in range(SEGMENTS)]


def _probes(active: DataFrame, occupied: list[np.ndarray], radius: int) -> DataFrame:
    """(query, segment, value): the occupied values that differ from a query's in exactly ``radius`` bits."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code in batch["code"].to_pylist():
                for n, values in enumerate(occupied):
                    own = np.uint16(code >> (n * WIDTH) & ((1 << WIDTH) - 1))
                    near = values[np.bitwise_count(values ^ own) == radius].astype(np.int32)
                    columns = [pa.array(np.full(len(near), x), t) for x, t in ((code, pa.int64()), (n, pa.int32()))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(near)], names=["query", "segment", "value"])

    return active.mapInArrow(look, "query bigint, segment int, value int")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, id, distance, rank): the ``k`` other rows nearest to each query, ties by id.

    Both inputs have (id, code). Queries are rows too, and a query is not its
    own neighbour. Rows with a null id or code take no part. With fewer than
    ``k`` other rows all of them are returned. Repeated ids count once.
    """
    first = Window.partitionBy("code").orderBy("id")
    usable = F.col("id").isNotNull() & F.col("code").isNotNull()
    # of equal codes only the smallest k + 1 ids can be among the nearest
    kept = (
        rows.where(usable).select("id", "code").distinct()
        .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).drop("_n")
    )
    index = stored(_segments(kept), "code-index")
    asked = stored(queries.where(usable).select("id", "code").distinct(), "code-queries")
    active = asked.select("code").distinct()
    found, done, occupied = None, None, _occupied(index)
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    for radius in range(WIDTH + 1):
        probes = _probes(active, occupied, radius)
        differ = F.col("query").bitwiseXOR(F.col("code"))
        apart = [F.bit_count(_segment(differ, n)) for n in range(SEGMENTS)]
        earliest = F.least(*[a * SEGMENTS + n for n, a in enumerate(apart)])
        met = (
            # both sides can be large, whatever their estimated sizes
            probes.hint("merge").join(index, ["segment", "value"])
            .where(earliest == F.lit(radius * SEGMENTS) + F.col("segment"))
            .select("query", "id", F.bit_count(differ).alias("distance"))
        )
        best = (met if found is None else found.unionByName(met)).withColumn("rank", F.row_number().over(nearest))
        best = stored(best.where(F.col("rank") <= k + 1), "code-best")
        covered = best.where((F.col("rank") == k + 1) & (F.col("distance") < SEGMENTS * (radius + 1)))
        covered = covered.select(F.col("query").alias("code"))
        ended = best.join(covered.withColumnRenamed("code", "query"), "query", "left_semi")
        done = ended if done is None else done.unionByName(ended)
        active = stored(active.join(covered, "code", "left_anti"), "code-active")
        found = best.join(covered.withColumnRenamed("code", "query"), "query", "left_anti").drop("rank")
        if active.isEmpty():
            break
    every = done.drop("rank").unionByName(found)
    others = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(every, "query")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        others.where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "id", "distance", "rank")
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows by sign code for every vector whose id is divisible by 20, among all vectors."""
    rows = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    rows = stored(rows, "codes")
    return nearest_codes(rows, rows.where(F.col("id") % 20 == 0)).withColumnRenamed("id", "vec_id")
