"""Connected components of the similarity graph, by alternating star steps.

The edge list itself is rewritten until every component is a star around its
smallest node. A large-star step links each node's larger neighbours to the
smallest node it knows; a small-star step does the same for its smaller
neighbours and itself. Both keep the components as they are, and the number
of steps grows with the logarithm of the longest chain, wherever its smallest
node sits. There is no cap on the rounds.

Each step is a min aggregate (partial on the map side, so a hub's many edges
shrink before the shuffle) joined back to the edges, where adaptive execution
can split a hub. Rounds are written to the shared checkpoint folder: that cuts
the lineage, and a lost executor costs only the current round. A round's files
go as soon as the next round is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctph_spark.session import checkpoint_root, materialize, work_dir
from ctph_spark.sources.sinks import drop_folder


def _ordered_ids(nodes: DataFrame) -> DataFrame:
    """(node, nid): 64-bit ids that increase with the node's sort order.

    A range-partitioned sort followed by ``monotonically_increasing_id``
    numbers nodes in order across partitions without gathering them. The
    mapping is checkpointed, so the ids are fixed for the rest of the job.
    """
    return materialize(nodes.select("node").distinct().orderBy("node").withColumn("nid", F.monotonically_increasing_id()))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hops = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hops.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(nid, label): the smallest id of the component of every id that has an edge.

    ``edges`` holds integer ids in columns ``a`` and ``b``, undirected, with
    repeats and self-links allowed. Ids without a link to another id are not
    returned; they are their own component.
    """
    spark = edges.sparkSession
    base = work_dir(spark, "components")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))

    def written(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{base}/{step}")
        return spark.read.schema("u bigint, v bigint").parquet(f"{base}/{step}")

    now = written(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").cast("bigint").alias("u"), F.least("a", "b").cast("bigint").alias("v"))
        .distinct(),
        0,
    )
    step, before = 0, None
    while (seen := now.select(mark.alias("m")).first().m) != before:
        before = seen
        step += 1
        now = written(_small_star(_large_star(now)), step)
        drop_folder(spark, f"{base}/{step - 1}")
    return now.select(F.col("u").alias("nid"), F.col("v").alias("label")).unionByName(
        now.select(F.col("v").alias("nid"), F.col("v").alias("label")).distinct()
    )


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges by links to the smallest id that they connect within the batch."""
    for batch in batches:
        ends = [np.asarray(batch.column(k)) for k in range(2)]
        ids, places = np.unique(np.concatenate(ends), return_inverse=True)
        a, b = places[: len(ends[0])], places[len(ends[0]) :]
        root = np.arange(len(ids))
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            for end in (a, b):
                np.minimum.at(root, root[end], low)
            while (root[root] != root).any():
                root = root[root]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def component_table_of_pairs(nodes: DataFrame, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(digest, cluster_id, cluster_size) of every node, where ``link`` finds the pairs.

    ``link`` gets (digest, nid) and returns pairs with their ``nid_a`` and
    ``nid_b``. Families of near-copies have far more pairs than members, so the
    pairs are thinned to links that connect the same ids where they are found,
    before anything is shuffled or stored.
    """
    ids = _ordered_ids(nodes)
    links = link(ids.withColumnRenamed("node", "digest")).select(F.col("nid_a").alias("a"), F.col("nid_b").alias("b"))
    return _sized(_named_components(ids, component_labels(links.mapInArrow(_thinned, "a bigint, b bigint"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``
    (undirected, both endpoints among the nodes). Returns (node, component).
    The steps run on integer ids given in node order, so the smallest id of
    a component is its smallest node.
    """
    checkpoint_root(nodes.sparkSession)
    ids = _ordered_ids(nodes)
    ea = ids.select(F.col("node").alias("a"), F.col("nid").alias("src"))
    eb = ids.select(F.col("node").alias("b"), F.col("nid").alias("dst"))
    id_edges = edges.join(ea, "a").join(eb, "b").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return _named_components(ids, component_labels(id_edges))


def _named_components(ids: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, component) from (node, nid) and the labels of the ids that have an edge."""
    labels = ids.join(labels, "nid", "left").select("node", F.coalesce("label", "nid").alias("label"))
    names = ids.select(F.col("nid").alias("label"), F.col("node").alias("component"))
    return labels.join(names, "label").select("node", "component")


def component_table(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(digest, cluster_id, cluster_size) for every node."""
    return _sized(connected_components(nodes, edges))


def _sized(comp: DataFrame) -> DataFrame:
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("digest"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def merge_components(old: DataFrame, new_nodes: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update cluster assignments with new nodes and edges, without redoing the old graph.

    ``old`` is (digest, cluster_id) of the nodes seen so far; ``new_nodes``
    (node) are nodes not in it; ``new_edges`` (a, b) are the edges that touch
    a new node. Each edge endpoint is replaced by its current cluster id (a
    new node is its own), components are found on that small graph of
    cluster ids, and every node takes the smallest id of its merged group.
    Because an old cluster id is the smallest digest of its cluster, the
    result equals the components of the whole graph.
    """
    cur = old.select(F.col("digest").alias("node"), F.col("cluster_id").alias("cid")).unionByName(
        new_nodes.select("node", F.col("node").alias("cid"))
    )
    ea = new_edges.join(cur.withColumnRenamed("node", "a").withColumnRenamed("cid", "ca"), "a")
    eb = ea.join(cur.withColumnRenamed("node", "b").withColumnRenamed("cid", "cb"), "b")
    cluster_edges = eb.select(F.col("ca").alias("a"), F.col("cb").alias("b")).where(F.col("a") != F.col("b"))
    touched = cluster_edges.select(F.col("a").alias("node")).unionByName(cluster_edges.select(F.col("b").alias("node")))
    merged = connected_components(touched.distinct(), cluster_edges.distinct())
    relabel = cur.join(merged.withColumnRenamed("node", "cid"), "cid", "left").select(
        F.col("node").alias("digest"), F.coalesce("component", "cid").alias("cluster_id")
    )
    sizes = relabel.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return relabel.join(sizes, "cluster_id").select("digest", "cluster_id", "cluster_size")
