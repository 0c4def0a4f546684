"""Family reports, enriched matches and similar files, checked against plain-Python results."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from ctph_spark.functions.ctph import digest_bytes
from ctph_spark.plans import content, lookups
from ctph_spark.sources.tables import load
from tests import reference as ref
from tests.helpers import exhaustive_matches


def clean(value):
    return (value or "").strip(ref.TRIM).lower() or None


def valid_reports(spark, folder):
    rows = load(spark, folder, "file_hashes").dropDuplicates(["obs_id"]).collect()
    return [(r, r.digest.strip(ref.TRIM)) for r in rows if ref.digest_error(r.digest) is None]


def test_enriched_matches(spark, odd_dir, odd_truth):
    reports = defaultdict(list)
    for r, digest in valid_reports(spark, odd_dir):
        reports[digest].append((r.obs_id, digest, clean(r.sha256), r.feed_id, clean(r.verdict)))
    matches = defaultdict(list)
    for (digest, probe), score in odd_truth.items():
        matches[probe] += [(*report, score) for report in reports[digest]]
    requests = load(spark, odd_dir, "lookup_requests").dropDuplicates(["request_id"]).collect()
    asked = [(r.request_id, r.digest.strip(ref.TRIM)) for r in requests if ref.digest_error(r.digest) is None]
    want = sorted(((n, *m) for n, probe in asked for m in matches[probe]), key=lambda row: row[:2])
    assert sorted(map(tuple, lookups.enrich_lookup_matches(spark, odd_dir).collect()), key=lambda row: row[:2]) == want


def test_similar_files(spark, sf_small):
    files = load(spark, sf_small, "file_blobs").where("content IS NOT NULL").collect()
    digests = {f.blob_id: digest_bytes(bytes(f.content)) for f in files}
    scores = exhaustive_matches(set(digests.values()), set(digests.values()))
    want = {(a, b): scores[digests[a], digests[b]] for a, b in combinations(sorted(digests), 2) if (digests[a], digests[b]) in scores}
    assert {(r.blob_a, r.blob_b): r.score for r in content.blob_near_duplicates(spark, sf_small).collect()} == want
