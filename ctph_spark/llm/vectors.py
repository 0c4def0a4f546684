"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine of at least t lie within a squared distance of
2 - 2 t. A rotation spreads that distance over all components; cut into
``BLOCKS`` blocks, at least one block holds no more than its proportional
share of it. So each block is joined by range under that share, and every
pair that some block lets through is verified on the whole vectors.

The range join deals vectors to the cells of a coarse grid over the first
two components of a block, and to those next cells that its range reaches.
Crowded cells are cut into tiles, and pairs of tiles are compared in separate
groups, so no task holds a whole cell. A group returns counts and one link
for each vector, never all pairs.

Block distances are computed on whole numbers, so every task finds the same
value for a pair: it is counted in the first block that lets it through, once.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.common import same, stored, table
from ctph_spark.operators.graph import component_labels

BLOCKS = 4
#: Vectors of a cell that are compared with as many others at once.
TILE = 1500
#: Whole-number steps to a unit of length.
SCALE = 1 << 20
#: The next cells in one direction; the other half finds this one.
AHEAD = [c for c in itertools.product((-1, 0, 1), repeat=2) if c > (0, 0)]


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(20_11).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _ranges(size: int, threshold: float) -> list[tuple[slice, float]]:
    """The components of each block and its reach in whole numbers, with room for their rounding."""
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [
        (slice(a, b), float(np.ceil(np.sqrt((2 - 2 * threshold) * (b - a) / size) * SCALE + np.sqrt(b - a) + 1)))
        for a, b in itertools.pairwise(edges)
    ]


def _placed(vectors: pd.Series) -> np.ndarray:
    """Unit vectors, rotated, in whole numbers."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) * np.abs(x).max(axis=1, keepdims=True)
    return np.rint(x @ rotation(x.shape[1]) * SCALE)


def _cells(threshold: float):
    @F.pandas_udf("array<struct<block:int,x:int,y:int,home:boolean>>")
    def cells(vectors: pd.Series) -> pd.Series:
        """For each vector, the cells it lives in and the next ones that its range reaches."""
        out: list[list[tuple]] = [[] for _ in vectors]
        for size, rows in pd.Series(range(len(vectors))).groupby(vectors.map(len).to_numpy()):
            placed = _placed(vectors.iloc[rows])
            for block, (part, reach) in enumerate(_ranges(size, threshold)):
                at = placed[:, part][:, :2]
                at = np.pad(at, ((0, 0), (0, 2 - at.shape[1])))
                width = 2 * reach
                home = np.floor(at / width)
                inside = at - home * width
                for n, (x, y) in zip(rows, home.astype(int).tolist(), strict=True):
                    out[n].append((block, x, y, True))
                for ahead in AHEAD:
                    # how far the neighbouring cell is along each axis
                    away = np.where(np.array(ahead) > 0, width - inside, np.where(np.array(ahead) < 0, inside, 0))
                    for i in np.flatnonzero((away <= reach).all(axis=1)):
                        out[rows.iloc[i]].append((block, int(home[i, 0]) + ahead[0], int(home[i, 1]) + ahead[1], False))
        return pd.Series([[dict(zip(("block", "x", "y", "home"), c, strict=True)) for c in cs] for cs in out], dtype=object)

    return cells


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` points reaches over the links ``a`` - ``b``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(threshold: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the first tile of a group and the second, or inside one tile."""
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        alone = bool(group["alone"].iloc[0])
        right = left if alone else right
        empty = pd.DataFrame({"id": np.zeros(0, int), "n": np.zeros(0, int), "root": np.zeros(0, int)})
        if not len(left) or not len(right):
            return empty
        size, block = len(left["embedding"].iloc[0]), int(group["block"].iloc[0])
        ranges = _ranges(size, threshold)
        p, q = _placed(left["embedding"]), _placed(right["embedding"])
        part, reach = ranges[block]
        u, v = p[:, part], q[:, part]
        near = (u**2).sum(axis=1)[:, None] + (v**2).sum(axis=1) - 2 * (u @ v.T) <= reach**2
        a, b = np.nonzero(np.triu(near, 1) if alone else near)
        for part, reach in ranges[:block]:
            later = ((p[a, part] - q[b, part]) ** 2).sum(axis=1) > reach**2
            a, b = a[later], b[later]
        x, y = (np.stack(s["embedding"]).astype(np.float64) for s in (left, right))
        x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
        lengths = np.linalg.norm(x, axis=1)[a] * np.linalg.norm(y, axis=1)[b]
        good = np.concatenate([np.einsum("ij,ij->i", x[a[i : i + 100_000]], y[b[i : i + 100_000]]) for i in range(0, len(a), 100_000)] or [np.zeros(0)]) >= threshold * lengths
        a, b = a[good], b[good]
        if not len(a):
            return empty
        ids = left["id"].to_numpy() if alone else np.concatenate([left["id"], right["id"]])
        copies = left["copies"].to_numpy() if alone else np.concatenate([left["copies"], right["copies"]])
        b = b if alone else b + len(left)
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        return pd.DataFrame({"id": ids, "n": n.astype(int), "root": ids[_roots(len(ids), a, b)]})[n > 0]

    return links


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept): the near-duplicates of each vector among those of its label.

    ``vectors`` has (vec_id, embedding, label). Two vectors link when their
    labels are equal and their cosine is at least ``threshold``. Nothing links
    to a vector that is null, empty, zero or holds a null or non-finite
    component, to one without id or label, or to one of another length. Equal
    vectors are compared once and counted by their ids. Each row gets a result
    row; rows that repeat an id count as one vector.
    """
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine & F.exists("embedding", lambda v: v != 0)
    rows = vectors.where(usable).select("vec_id", "label", "embedding").distinct()
    content = ["label", "embedding"]
    kinds = stored(
        rows.groupBy(*content).agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vectors"
    )
    key = ["label", "size", "block", "x", "y"]
    cells = stored(
        kinds.withColumn("size", F.size("embedding")).withColumn("_c", F.explode(_cells(threshold)("embedding"))).select("id", "copies", "label", "size", "embedding", "_c.*"),
        "vector-cells",
    )
    tiles = cells.groupBy(*key).agg(
        F.ceil(F.count_if("home") / TILE).cast("int").alias("homes"), F.ceil(F.count_if(~F.col("home")) / TILE).cast("int").alias("guests")
    )
    dealt = cells.join(tiles.where("homes > 0"), key)
    mix = F.xxhash64("id")
    tile = F.when(F.col("home"), F.pmod(mix, "homes")).otherwise(F.pmod(mix, "guests")).cast("int")
    # a group is a pair of tiles (i, j): of homes when j < homes, else of homes with guests
    upto = lambda first, last: F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    pair = lambda i, j, side: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(side).alias("side"))
    last = F.col("homes") + F.col("guests") - 1
    as_home = F.concat(
        F.transform(upto(F.col("t"), last), lambda j: pair(F.col("t"), j, 0)),
        F.transform(upto(F.lit(0), F.col("t") - 1), lambda i: pair(i, F.col("t"), 1)),
    )
    as_guest = F.transform(upto(F.lit(0), F.col("homes") - 1), lambda i: pair(i, F.col("homes") + F.col("t"), 1))
    pairs = dealt.withColumn("t", tile).withColumn("_p", F.explode(F.when(F.col("home"), as_home).otherwise(as_guest)))
    found = stored(
        pairs.select(*key, "_p.*", "id", "copies", "embedding", (F.col("_p.i") == F.col("_p.j")).alias("alone"))
        .groupBy(*key, "i", "j")
        .applyInPandas(_links(threshold), "id bigint, n bigint, root bigint"),
        "vector-links",
    )
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    copies = kinds.where("copies > 1").select(*content, "id", "copies")
    # every id with its kind's figures; most ids are the only one of their kind
    others = rows.join(copies, same(rows, copies, content)).select("vec_id", "id", "copies")
    of = others.unionByName(kinds.where("copies = 1").select(F.col("id").alias("vec_id"), "id", "copies"))
    figures = (
        of.join(linked, "id", "left").join(labels.withColumnRenamed("nid", "id"), "id", "left")
        .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "id").alias("component_id"))
        .groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    )
    every = vectors.select("vec_id").join(figures, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_vectors(table(spark, sf_dir, "embeddings"))
