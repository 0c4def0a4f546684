"""Cluster drift and request latency against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from ctph_spark.plans import lookups
from ctph_spark.sources.tables import load


def _clusters(digests: set[str], scores: list) -> dict[str, str]:
    near = defaultdict(set)
    for a, b, _ in scores:
        if a in digests and b in digests:
            near[a].add(b)
    cluster: dict[str, str] = {}
    for first in sorted(digests):
        todo = [] if first in cluster else [first]
        while todo:
            d = todo.pop()
            if d not in cluster:
                cluster[d] = first
                todo.extend(near[d])
    return cluster


def test_request_latency(spark, odd_dir):
    first: dict[int, dt.datetime] = {}
    for r in load(spark, odd_dir, "answer_log").collect():
        first[r.request_id] = min(first.get(r.request_id, r.answered_at), r.answered_at)
    batches = defaultdict(dict)
    for r in load(spark, odd_dir, "lookup_requests").collect():
        wait = (first[r.request_id] - r.requested_at).total_seconds() if r.request_id in first else None
        batches[r.batch_id][r.request_id] = wait
    rows = lookups.request_latency_report(spark, odd_dir).collect()
    assert {r.batch_id for r in rows} == set(batches) and len(rows) == len(batches)
    for r in rows:
        waits = sorted(w for w in batches[r.batch_id].values() if w is not None)
        assert (r.n_requests, r.n_answered) == (len(batches[r.batch_id]), len(waits))
        if waits:
            p95 = next(w for n, w in enumerate(waits, 1) if 100 * n >= 95 * len(waits))
            assert (r.avg_seconds, r.p95_seconds, r.max_seconds) == pytest.approx((sum(waits) / len(waits), p95, waits[-1]))
        else:
            assert (r.avg_seconds, r.p95_seconds, r.max_seconds) == (None, None, None)
