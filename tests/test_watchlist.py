"""Watchlist proposals against a plain greedy loop."""

from __future__ import annotations

import random
from collections import defaultdict

from ctph_spark.operators.coverage import greedy_coverage
from ctph_spark.plans import watchlist
from ctph_spark.sources.tables import load
from tests import reference as ref
from tests.helpers import exhaustive_matches


def plain(catches: dict, weights: dict, k: int) -> list[tuple]:
    left, out = set(weights), []
    while left and len(out) < k:
        gain = lambda c: sum(weights[i] for i in catches[c] & left)
        best = min(catches, key=lambda c: (-gain(c), c))
        out.append((best, gain(best)))
        left -= catches[best]
    return out


def test_greedy_choices_with_ties(spark):
    rng = random.Random(2)
    catches = {c: {c, *rng.sample(range(40), rng.randrange(6))} for c in range(40)}
    weights = {i: rng.randrange(1, 4) for i in range(40)}
    pairs = spark.createDataFrame([(c, i) for c, items in catches.items() for i in items], "candidate bigint, item bigint")
    heavy = spark.createDataFrame(list(weights.items()), "item bigint, weight bigint")
    assert greedy_coverage(pairs, heavy, 8) == plain(catches, weights, 8)
    few = pairs.where("candidate < 2 AND item < 2")
    assert sum(n for _, n in greedy_coverage(few, heavy, 50)) == sum(weights[i] for i in {r.item for r in few.collect()})
    assert greedy_coverage(pairs.limit(0), heavy, 5) == []


def test_proposals_equal_a_plain_greedy_loop(spark, odd_dir):
    reports = {r.obs_id: r for r in load(spark, odd_dir, "file_hashes").collect() if ref.digest_error(r.digest) is None}
    weights = defaultdict(int)
    for r in reports.values():
        if (r.verdict or "").strip().lower() == "malicious":
            weights[r.digest.strip(ref.TRIM)] += 1
    watched = {r.digest.strip(ref.TRIM) for r in load(spark, odd_dir, "watchlist").collect() if r.active and ref.digest_error(r.digest) is None}
    for c, _ in exhaustive_matches(set(weights), watched):
        weights.pop(c, None)
    catches = {d: {d} for d in weights}
    for a, b in exhaustive_matches(set(weights), set(weights)):
        catches[a].add(b)
    want, total = [], 0
    for rank, (digest, n) in enumerate(plain(catches, weights, 6), 1):
        total += n
        want.append((rank, digest, n, total))
    got = watchlist.suggest_watchlist_entries(spark, odd_dir, 6)
    assert sorted(map(tuple, got.collect())) == want and len(want) == 6
