"""Lookups against exhaustive scoring of every pair, on the odd tables and built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ctph_spark.operators import candidates as C
from ctph_spark.operators import index as I
from ctph_spark.operators import lookup as L
from ctph_spark.operators.selfjoin import self_pairs
from ctph_spark.sources.tables import load
from tests import reference as ref
from tests.helpers import exhaustive_matches, valid_digests


def _valid_digests(spark, folder, table):
    return valid_digests(spark, folder, table)


def _exhaustive(corpus, probes):
    return exhaustive_matches(corpus, probes)


def _as_dict(df, a="corpus_digest", b="probe_digest"):
    rows = df.collect()
    out = {(r[a], r[b]): r.score for r in rows}
    assert len(out) == len(rows), "repeated pairs"
    return out


@pytest.mark.parametrize("strategy", ["postings", "overlap"])
def test_lookup_many_equals_exhaustive(spark, odd_dir, odd_truth, strategy):
    corpus = I.digest_index(load(spark, odd_dir, "file_hashes"))
    probes = I.digest_index(load(spark, odd_dir, "lookup_requests"))
    assert _as_dict(L.lookup_many(corpus, probes, strategy=strategy)) == odd_truth


def test_lookup_independent_of_partitioning(spark, odd_dir, odd_truth):
    corpus = I.digest_index(load(spark, odd_dir, "file_hashes").repartition(13))
    probes = I.digest_index(load(spark, odd_dir, "lookup_requests").repartition(3)).repartition(5)
    # no broadcast: both sides are shuffled on (scale, gram)
    assert _as_dict(L.lookup_many(corpus, probes.repartition(3))) == odd_truth


def test_candidate_joins_agree(spark, odd_dir):
    corpus = I.digest_index(load(spark, odd_dir, "file_hashes"))
    probes = I.digest_index(load(spark, odd_dir, "lookup_requests"))
    overlap = set(map(tuple, C.candidates_overlap(corpus, probes, include_identical=True).collect()))
    postings = set(map(tuple, C.candidates_postings(corpus, probes, include_identical=True).collect()))
    without = set(map(tuple, C.candidates_postings(corpus, probes).collect()))
    assert overlap == postings
    assert without == {p for p in postings if p[0] != p[1]}


EDGE = [
    ("48:ABCDEFGHIJ:abc", "48:ABCDEFGHIJ:abc"),
    ("48:ABC:JKLMNOPQ", "48:ABC:JKLMNOPQ"),
    ("3:AB:A", "3:AB:A"),
    ("48:ABCDEFGHIJ:abc", "48:ABCDEFGxyz:def"),
    ("48:abc:KLMNOPQRST", "48:def:KLMNOPQRSz"),
    ("96:ABCDEFGHIJ:abc", "48:xyz:ABCDEFGHIJ"),
    ("48:xyz:ABCDEFGHIJ", "96:ABCDEFGHIJ:abc"),
    ("192:ABCDEFGHIJ:ABCDEFGHIJ", "48:ABCDEFGHIJ:ABCDEFGHIJ"),
    ("48:ABCDEFGHIJ:abc", "48:xyz:ABCDEFGHIJ"),
    ("48:ABCDEFG:a", "48:ABCDEFz:b"),
    ("48:ABCDEFG:a", "48:ABCDEFH:b"),
    ("48:abAAAAcd:x", "48:abAAAAAcd:y"),
    ("3:AAAAB:C", "3:AAAAAB:C"),
    ("3:AXGBicFlgVNhBGcL6wCrFQEv:AXGHsNhxLsr2C", "3:AXGBicFlIHBGcL6wCrFQEv:AXGH6xLsr2C"),
    ("3221225472:ABCDEFGHIJ:abc", "1610612736:xyz:ABCDEFGHIJ"),
]


@pytest.mark.parametrize("corpus_digest,probe_digest", EDGE)
def test_edge_pairs_alone(spark, corpus_digest, probe_digest):
    c = I.digest_index(spark.createDataFrame([(corpus_digest,)], "digest string"))
    p = I.digest_index(spark.createDataFrame([(probe_digest,)], "digest string"))
    got = _as_dict(L.lookup_many(c, p))
    s = ref.score(corpus_digest, probe_digest)
    assert got == ({(corpus_digest, probe_digest): s} if s >= 1 else {})
    one = _as_dict(L.lookup_one(spark, c, probe_digest))
    assert one == got


def test_lookup_one_equals_exhaustive(spark, odd_dir, odd_sets):
    corpus, _ = odd_sets
    index = I.digest_index(load(spark, odd_dir, "file_hashes"))
    for probe in sorted(corpus)[:3] + ["  48:ABCDEFGHIJ:abc\n"]:
        p = probe.strip(ref.TRIM)
        want = {(c, p): s for c in corpus if (s := ref.score(c, p)) >= 1}
        assert _as_dict(L.lookup_one(spark, index, probe)) == want


def test_lookup_one_rejects_invalid(spark):
    index = I.digest_index(spark.createDataFrame([("3:ABC:DEF",)], "digest string"))
    with pytest.raises(ValueError, match="3:A!:B"):
        L.lookup_one(spark, index, "3:A!:B")


def test_empty_inputs(spark):
    empty = I.digest_index(spark.createDataFrame([], "digest string"))
    some = I.digest_index(spark.createDataFrame([("48:ABCDEFGHIJ:abc",)], "digest string"))
    assert L.lookup_many(empty, some).count() == 0
    assert L.lookup_many(some, empty).count() == 0


def test_self_pairs_equal_exhaustive(spark, sf_small):
    corpus = _valid_digests(spark, sf_small, "file_hashes")
    truth = {(a, b): s for (a, b), s in _exhaustive(corpus, corpus).items() if a < b}
    got = _as_dict(self_pairs(I.digest_index(load(spark, sf_small, "file_hashes"))), "digest_a", "digest_b")
    assert got == truth


def test_audit_finds_nothing_missed(spark, odd_dir):
    corpus = I.digest_index(load(spark, odd_dir, "file_hashes"))
    probes = I.digest_index(load(spark, odd_dir, "lookup_requests"))
    audit = L.audit(L.lookup_many(corpus, probes), L.brute_force_matches(corpus, probes), ["corpus_digest", "probe_digest"])
    assert audit.where(F.col("status") != "both").count() == 0
