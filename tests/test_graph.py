"""Connected components and their incremental update against union-find."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ctph_spark.operators import graph as G
from ctph_spark.operators import index as I
from ctph_spark.operators import lookup as L
from ctph_spark.operators.selfjoin import self_pairs
from ctph_spark.sources.tables import load
from tests import reference as ref


def _random_graph(seed, n=300, m=260):
    rnd = random.Random(seed)
    nodes = [f"n{i:04d}" for i in range(n)]
    # a long chain plus random edges, so that labels must travel far
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 120)]
    edges += [tuple(rnd.sample(nodes, 2)) for _ in range(m)]
    return nodes, edges


def test_components_match_union_find(spark):
    for seed in range(2):
        nodes, edges = _random_graph(seed)
        ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
        edf = spark.createDataFrame(edges, "a string, b string")
        got = {r.node: r.component for r in G.connected_components(ndf, edf).collect()}
        assert got == ref.components(nodes, edges)


def test_long_chain_with_its_smallest_node_at_the_far_end(spark):
    n = 500
    rows = [(i, i + 1) for i in range(1, n)] + [(n, 0)] + [(1000, 1000), (7, 8), (2000, 2001)]
    got = {r.nid: r.label for r in G.component_labels(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 2000: 2000, 2001: 2000}


def test_no_edges_give_no_labels(spark):
    assert G.component_labels(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_component_table_sizes(spark):
    nodes, edges = _random_graph(5)
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    rows = G.component_table(ndf, edf).collect()
    comp = ref.components(nodes, edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert {(r.digest, r.cluster_id, r.cluster_size) for r in rows} == {(n, comp[n], sizes[comp[n]]) for n in nodes}


def test_merge_components_equals_full_recompute(spark):
    nodes, edges = _random_graph(9)
    old_nodes = nodes[:200]
    old_edges = [e for e in edges if e[0] in old_nodes and e[1] in old_nodes]
    new_edges = [e for e in edges if e not in old_edges]
    old = G.component_table(
        spark.createDataFrame([(n,) for n in old_nodes], "node string"),
        spark.createDataFrame(old_edges, "a string, b string"),
    ).select("digest", "cluster_id")
    merged = G.merge_components(
        old,
        spark.createDataFrame([(n,) for n in nodes[200:]], "node string"),
        spark.createDataFrame(new_edges, "a string, b string"),
    )
    comp = ref.components(nodes, edges)
    assert {(r.digest, r.cluster_id) for r in merged.collect()} == set(comp.items())


def test_corpus_clusters(spark, sf_small):
    index = I.digest_index(load(spark, sf_small, "file_hashes"))
    pairs = self_pairs(index)
    nodes = [r.digest for r in index.select("digest").collect()]
    edges = [(r.digest_a, r.digest_b) for r in pairs.collect()]
    got = G.component_table(index.select(F.col("digest").alias("node")), pairs.select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")))
    assert {(r.digest, r.cluster_id) for r in got.collect()} == set(ref.components(nodes, edges).items())
    assert L.lookup_many(index, index, include_identical=False).count() == 2 * pairs.count()


def test_near_copies_meet_few_times(spark):
    """Near-copies share dozens of grams; they must not be paired once for each of them."""
    import random

    from ctph_spark.operators import index as I
    from ctph_spark.operators.selfjoin import _members, self_pairs

    rng, text = random.Random(5), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz01234567"
    # digests made up for the test: one character edited in each
    copies = {f"48:{text[:k]}{rng.choice('+/')}{text[k + 1:]}:x" for k in range(60)}
    index = I.digest_index(spark.createDataFrame([(d,) for d in copies], "digest string"))
    pairs = len(copies) * (len(copies) - 1) // 2
    assert self_pairs(index).count() == pairs
    groups = _members(index, None).groupBy("hub").count().collect()
    assert sum(r["count"] * (r["count"] - 1) // 2 for r in groups) < 8 * pairs


def test_pairs_carry_facts(spark):
    from ctph_spark.operators import index as I
    from ctph_spark.operators.selfjoin import both_directions, self_pairs

    # the last two have no gram and are equal once runs are cut
    digests = ["48:ABCDEFGHIJ:abc", "48:ABCDEFGxyz:def", "48:abAAAA:x", "48:abAAAAA:x"]
    index = I.digest_index(spark.createDataFrame([(d,) for d in digests], "digest string"))
    facts = spark.createDataFrame([(d, k) for k, d in enumerate(digests[:3])], "digest string, k int")
    got = {(r.digest, r.other): (r.score, r.k, r.other_k) for r in both_directions(self_pairs(index, facts)).collect()}
    a, b, c, d = digests
    assert got == {(a, b): (71, 0, 1), (b, a): (71, 1, 0), (c, d): (100, 2, None), (d, c): (100, None, 2)}
