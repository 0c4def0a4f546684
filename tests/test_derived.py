"""Jobs derived from the match set, checked against plain-Python results on the odd tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from ctph_spark.plans import corpus as P
from ctph_spark.plans import lookups as Q
from ctph_spark.operators import approx as A
from ctph_spark.operators import index as I
from ctph_spark.sources.tables import load
from tests import reference as ref
from tests.helpers import exhaustive_matches


@pytest.fixture(scope="module")
def by_probe(odd_truth):
    out = defaultdict(list)
    for (c, p), s in odd_truth.items():
        out[p].append((c, s))
    return out


def test_top_k(spark, odd_dir, by_probe):
    got = {(r.probe_digest, r.rank): (r.corpus_digest, r.score) for r in Q.top_k_matches_per_probe(spark, odd_dir).collect()}
    want = {}
    for p, ms in by_probe.items():
        for rank, (c, s) in enumerate(sorted(ms, key=lambda x: (-x[1], x[0].encode()))[:10], start=1):
            want[(p, rank)] = (c, s)
    assert got == want


def test_best_match_and_summary(spark, odd_dir, odd_sets, by_probe):
    corpus, _ = odd_sets
    reqs = {r.request_id: r for r in load(spark, odd_dir, "lookup_requests").collect()}
    got = {r.request_id: r for r in Q.best_match_per_request(spark, odd_dir).collect()}
    assert set(got) == set(reqs)
    for rid, req in reqs.items():
        row = got[rid]
        p = req.digest.strip(ref.TRIM) if ref.digest_error(req.digest) is None else None
        assert row.probe_digest == p
        ms = by_probe.get(p, []) if p else []
        if ms:
            best = min(ms, key=lambda x: (-x[1], x[0].encode()))
            assert (row.best_digest, row.best_score) == best
        else:
            assert row.best_digest is None and row.best_score is None
        assert row.n_matches == len(ms)
        assert row.exact == (p is not None and p in corpus)
    summary = {r.batch_id: r for r in Q.request_hit_summary(spark, odd_dir).collect()}
    per_batch = defaultdict(set)
    for rid, req in reqs.items():
        per_batch[req.batch_id].add(rid)
    for b, rids in per_batch.items():
        s = summary[b]
        assert s.n_requests == len(rids)
        assert s.n_valid == sum(got[r].probe_digest is not None for r in rids)
        assert s.n_matched == sum(got[r].n_matches > 0 for r in rids)
        assert s.n_exact == sum(bool(got[r].exact) for r in rids)


def test_score_histogram(spark, odd_dir, odd_truth):
    got = {r.score: (r.n_pairs, r.n_identical) for r in Q.match_score_histogram(spark, odd_dir).collect()}
    want = defaultdict(lambda: [0, 0])
    for (c, p), s in odd_truth.items():
        want[s][0] += 1
        want[s][1] += c == p
    assert got == {k: tuple(v) for k, v in want.items()}


def test_candidate_load(spark, odd_dir, odd_sets, by_probe):
    corpus, probes = odd_sets
    reports = load(spark, odd_dir, "file_hashes").dropDuplicates(["obs_id"]).collect()
    per_digest = Counter(r.digest.strip(ref.TRIM) for r in reports if ref.digest_error(r.digest) is None)
    got = {r.probe_digest: r for r in Q.candidate_load_per_probe(spark, odd_dir).collect()}
    assert set(got) == probes
    for p in probes:
        ms = by_probe.get(p, [])
        assert got[p].n_matches == len(ms)
        assert got[p].n_reports == sum(per_digest[c] for c, _ in ms)
        assert got[p].n_candidates >= len([c for c, _ in ms if ref.grams(ref.parts(c)[1]) or ref.grams(ref.parts(c)[2])])


def test_family_knn(spark, odd_dir, by_probe):
    reports = load(spark, odd_dir, "file_hashes").dropDuplicates(["obs_id"]).collect()
    counts = defaultdict(Counter)
    for r in reports:
        tag = (r.family_tag or "").strip(ref.TRIM).lower()
        if ref.digest_error(r.digest) is None and tag:
            counts[r.digest.strip(ref.TRIM)][tag] += 1
    label = {d: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for d, c in counts.items()}
    want = {}
    for p, ms in by_probe.items():
        nb = sorted([(c, s) for c, s in ms if c in label], key=lambda x: (-x[1], x[0].encode()))[:5]
        if not nb:
            continue
        votes = Counter()
        for c, s in nb:
            votes[label[c]] += s
        tag, support = min(votes.items(), key=lambda kv: (-kv[1], kv[0]))
        want[p] = (tag, support, len(nb))
    got = {r.probe_digest: (r.family_tag, r.support, r.n_neighbors) for r in Q.family_attribution_knn(spark, odd_dir).collect()}
    assert got == want


def test_sample_has_whole_match_sets(spark, odd_dir, odd_sets):
    corpus, _ = odd_sets
    rows = Q.sample_corpus_probes(spark, odd_dir).collect()
    chosen = {r.probe_digest for r in rows}
    assert all((p, p) in {(r.corpus_digest, r.probe_digest) for r in rows} for p in chosen)
    truth = exhaustive_matches(corpus, chosen)
    assert {(r.corpus_digest, r.probe_digest): r.score for r in rows} == truth
    n = len(corpus)
    assert abs(len(chosen) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3


def test_hot_grams_within_bounds(spark, odd_dir):
    index = I.digest_index(load(spark, odd_dir, "file_hashes"))
    exact = {(r.scale, r.gram): r.n_digests for r in A.key_counts(index).collect()}
    n = index.count()
    got = {(r.scale, r.gram): r.est_digests for r in A.approx_hot_grams(index).collect()}
    assert all(k in got for k, v in exact.items() if v >= 0.001 * n)
    assert all(exact[k] >= 0.0005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)


def test_sampled_hot_grams_estimate(spark, odd_dir):
    index = I.digest_index(load(spark, odd_dir, "file_hashes"))
    exact = {(r.scale, r.gram): r.n_digests for r in A.key_counts(index).collect()}
    n = index.count()
    share = 0.002
    got = {(r.scale, r.gram): r.est_digests for r in A.approx_hot_grams(index, share=share, rate=0.6).collect()}
    assert any(v != round(v) for v in got.values())  # counts were scaled up, so rows were sampled
    hottest = [k for k, v in exact.items() if v >= 4 * share * n]
    assert hottest and all(k in got for k in hottest)
    assert all(abs(got[k] - exact[k]) <= 0.5 * exact[k] for k in hottest)
    assert all(k in exact for k in got)


def test_approx_distinct_per_feed_day(spark, odd_dir):
    got = {(r.feed_id, r.day): r.est_digests for r in P.approx_distinct_digests_per_feed_day(spark, odd_dir).collect()}
    exact = defaultdict(set)
    for r in load(spark, odd_dir, "file_hashes").collect():
        if ref.digest_error(r.digest) is None and r.first_seen is not None:
            exact[(r.feed_id, r.first_seen.astimezone(dt.timezone.utc).date())].add(r.digest.strip(ref.TRIM))
    assert set(got) == set(exact)
    for k, ds in exact.items():
        n = len(ds)
        assert abs(got[k] - n) <= (1 if n < 10 else 0.1 * n)
