"""Hard negatives: rows of another label that score a little below an anchor's nearest rows of its own.

A score is an inner product. Each vector is stored with the mean and the
deviation of its segments, for a few long segments and for more short ones.
Over a segment of n components the product of two vectors lies within
n * mean * mean plus or minus deviation * deviation, so sums over the segments
bound the score. Rows whose bounds rule them out for an anchor are dropped,
first by the long segments, then by the short ones, and only what is left is
scored exactly.

Anchors are worked on in blocks of bounded size, each against all rows where
they are read. A task keeps only the best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctph_spark.llm.common import stored, table

#: Segments of a vector at each level, long ones first.
LEVELS = (4, 16)
#: Anchors that are sent to the tasks at once.
BLOCK = 20_000
#: Anchors and rows that are compared at once.
TILE = 2000
#: The share of pairs up to which each is bounded and scored by itself, not the whole tile.
FEW = 0.02
VECTOR = "id bigint, label int, vector array<double>, means array<double>, deviations array<double>"


def _with_summaries(rows: DataFrame, length: int) -> DataFrame:
    """Pad the vectors of (id, label, vector) to ``length`` and add the scaled mean and deviation of each segment."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            x = np.zeros((batch.num_rows, length))
            x[np.arange(length) < sizes[:, None]] = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            means, deviations = [], []
            for count in LEVELS:
                parts = x.reshape(len(x), count, length // count)
                mean = parts.mean(axis=2)
                means.append(mean * np.sqrt(length // count))
                deviations.append(np.linalg.norm(parts - mean[..., None], axis=2))
            columns = [x, np.hstack(means), np.hstack(deviations)]
            lists = [pa.FixedSizeListArray.from_arrays(c.ravel(), c.shape[1]).cast(pa.list_(pa.float64())) for c in columns]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *lists], names=["id", "label", "vector", "means", "deviations"])

    return rows.mapInArrow(summarise, VECTOR)


class Vectors:
    """Rows of the stored table as arrays."""

    def __init__(self, data: pa.RecordBatch | pa.Table):
        self.id, self.label = (np.asarray(data[c]) for c in ("id", "label"))
        flat = lambda c: np.concatenate([np.asarray(p.flatten()) for p in getattr(data[c], "chunks", [data[c]])] or [np.zeros(0)])
        self.vector, means, deviations = (
            (x := flat(c)).reshape(len(self.id), len(x) // max(len(self.id), 1)) for c in ("vector", "means", "deviations")
        )
        cuts = np.cumsum(LEVELS)[:-1]
        self.levels = list(zip(np.split(means, cuts, axis=1), np.split(deviations, cuts, axis=1), strict=True))

    def part(self, chosen) -> Vectors:
        out = object.__new__(Vectors)
        out.id, out.label, out.vector = self.id[chosen], self.label[chosen], self.vector[chosen]
        out.levels = [(m[chosen], d[chosen]) for m, d in self.levels]
        return out


def scored(anchors: Vectors, rows: Vectors, allowed: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, row, score) of the allowed pairs whose score lies between the anchor's ``least`` and ``most``."""
    slack = 1e-9 * np.linalg.norm(anchors.vector, axis=1).max(initial=0) * np.linalg.norm(rows.vector, axis=1).max(initial=0)
    i = j = None

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a @ b.T if i is None else np.einsum("ij,ij->i", a[i], b[j])

    for (mean_a, deviation_a), (mean_b, deviation_b) in zip(anchors.levels, rows.levels, strict=True):
        middle, spread = product(mean_a, mean_b), product(deviation_a, deviation_b) + slack
        low, high = (x[:, None] if i is None else x[i] for x in (least, most))
        possible = (middle + spread >= low) & (middle - spread <= high)
        if i is not None:
            i, j = i[possible], j[possible]
            continue
        allowed = allowed & possible
        if np.count_nonzero(allowed) <= FEW * allowed.size:
            i, j = np.nonzero(allowed)
    score = product(anchors.vector, rows.vector)
    if i is None:
        i, j = np.nonzero(allowed & (score >= least[:, None]) & (score <= most[:, None]))
        return i, j, score[i, j]
    held = (score >= least[i]) & (score <= most[i])
    return i[held], j[held], score[held]


class Best:
    """The ``k`` best (score, id) of each slot: higher scores first, then smaller ids."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor
        self.slot, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = floor.copy()  # what a new row has to reach to be among the best of a slot

    def add(self, slot: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        held = score >= self.least[slot]
        if not held.any():
            return
        slot, score, id = (np.append(a, b[held]) for a, b in ((self.slot, slot), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, slot))
        slot, score, id = slot[order], score[order], id[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept, last = rank < self.k, rank == self.k - 1
        self.slot, self.score, self.id = slot[kept], score[kept], id[kept]
        self.least[slot[last]] = score[last]


def _search(rows: DataFrame, anchors: DataFrame, slots: int, k: int, bounds: Callable, same_label: bool) -> DataFrame:
    """(anchor_id, slot, id, score): each task's ``k`` best rows for each slot of each anchor of a block.

    ``bounds(anchors)`` gives the least and greatest score of each slot, as two
    arrays with a row for each anchor.
    """
    held = rows.sparkSession.sparkContext.broadcast(anchors.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Vectors(held.value)
        low, high = bounds(held.value)
        best = Best(low.ravel().astype(float), k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                here = Vectors(batch.slice(start, TILE))
                for first in range(0, len(asked.id), TILE):
                    block = slice(first, first + TILE)
                    some = asked.part(block)
                    allowed = (some.label[:, None] == here.label) == same_label
                    allowed &= some.id[:, None] != here.id
                    least = best.least.reshape(-1, slots)[block].min(axis=1)
                    i, j, score = scored(some, here, allowed, least, high[block].max(axis=1))
                    for slot in range(slots):
                        fits = score <= high[block][i, slot]
                        best.add((first + i[fits]) * slots + slot, score[fits], here.id[j[fits]])
        columns = [asked.id[best.slot // slots], best.slot % slots, best.id, best.score.astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "id", "score"])

    return rows.mapInArrow(search, "anchor_id bigint, slot bigint, id bigint, score bigint")


def _best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of all tasks, with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, between: tuple[int, int] = (50, 95)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has (id, label, vector) with whole numbers as components and
    ``anchors`` the ids of some of them. An anchor's positives are its best
    rows of the same label. Each gets the best rows of other labels whose score
    is from 50 to 95 percent of its own (``between``). Ties go to smaller ids.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part. Shorter vectors count as ending in zeros. Repeated anchors
    count once; a repeated row is a candidate each time. Scores are exact below
    2^53. Empty tables give no rows.
    """
    spark = rows.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.select("id", F.col("label").cast("int").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    whole = whole.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    longest = whole.agg(F.max(F.size("vector")).alias("n")).first().n or 1
    whole = stored(_with_summaries(whole, -(-longest // LEVELS[-1]) * LEVELS[-1]), "summaries")
    asked = whole.join(anchors.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    asked = stored(asked.select(*whole.columns), "anchors")
    blocks, out = -(-asked.count() // BLOCK), None
    for number in range(max(blocks, 1)):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == number)
        everything = lambda held: (np.full((held.num_rows, 1), -np.inf), np.full((held.num_rows, 1), np.inf))
        near = _best(_search(whole, block, 1, positives, everything, True), ["anchor_id"], positives)
        near = stored(near.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("slot", "positive_score"))).alias("of"))
        ranged = [F.col("of")[F.lit(n).cast("bigint")] for n in range(positives)]

        def limits(held: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            own = np.array([[np.nan if s is None else s for s in row] for row in held["scores"].to_pylist()], float).reshape(-1, positives)
            none = np.isnan(own) | (own < 0)
            low, high = np.ceil(own * between[0] / 100), np.floor(own * between[1] / 100)
            return np.where(none, np.inf, low), np.where(none, -np.inf, high)

        with_scores = block.join(scores, "id").select(*block.columns, F.array(*ranged).alias("scores"))
        found = _best(_search(whole, with_scores, positives, negatives, limits, False), ["anchor_id", "slot"], negatives)
        found = found.select("anchor_id", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        found = stored(near.join(found, ["anchor_id", "slot"]).drop("slot"), "hard-negatives")
        out = found if out is None else out.unionByName(found)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for the vectors whose id is divisible by 50, among all vectors.

    Every seventh vector gets the next label, so that some near vectors differ in it.
    """
    rows = table(spark, sf_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = rows.where(usable).select(F.col("vec_id").alias("id"), moved.alias("label"), whole.alias("vector"))
    return hard_negatives(rows, rows.where(F.col("id") % 50 == 0))
