"""The stored inverted index: exact answers, corrections, pruned scans and joins without a shuffle of the corpus."""

from __future__ import annotations

import re
import uuid

import pytest
from ctph_spark.operators import index as I
from ctph_spark.plans import postings as P
from ctph_spark.plans import store
from ctph_spark.sources.tables import load
from tests.helpers import exhaustive_matches


@pytest.fixture
def name() -> str:
    return f"postings_{uuid.uuid4().hex[:12]}"


def _index(spark, digests) -> object:
    return P._indexed(spark.createDataFrame([(d,) for d in digests], "digest string"))


def _answers(df) -> dict:
    rows = df.collect()
    found = {(r.corpus_digest, r.probe_digest): r.score for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("few", [1000, 0])
def test_small_and_large_lookups_equal_scoring_every_pair(spark, odd_dir, odd_sets, odd_truth, name, monkeypatch, few):
    monkeypatch.setattr(P, "FEW_KEYS", few)
    index = P.create_postings(store.corpus_digests(spark, odd_dir), name)
    assert _answers(P.lookup_postings(index, I.digest_index(load(spark, odd_dir, "lookup_requests")))) == odd_truth
    one = sorted(p for _, p in odd_truth)[0]
    assert _answers(P.lookup_postings(index, _index(spark, [one]))) == {k: v for k, v in odd_truth.items() if k[1] == one}
    assert P.lookup_postings(index, _index(spark, [one]).limit(0)).count() == 0


def test_corrections_add_a_segment_and_list_what_is_gone(spark, odd_sets, name):
    corpus = sorted(odd_sets[0])
    first, later = corpus[::2], corpus[1::2]
    rows = lambda ds: spark.createDataFrame([(d,) for d in ds], "digest string")
    P.create_postings(_index(spark, first), name)
    changed = P.correct_postings(spark, name, rows(first[:20]), rows(later))
    assert len(changed.segments) == 2
    assert {r.digest for r in spark.newSession().table(name).collect()} == set(corpus) - set(first[:20])
    assert P.correct_postings(spark, name, rows(first[:20]), rows(later)) == changed  # nothing new: the same state
    back = P.correct_postings(spark, name, rows(later[:5]), rows(first[:20]))
    assert len(back.segments) == 2  # known digests come back without new postings
    live = set(corpus) - set(later[:5])
    probes = sorted(odd_sets[1])[:40]
    want = exhaustive_matches(live, set(probes))
    assert _answers(P.lookup_postings(back, _index(spark, probes))) == want
    merged = P.compact(spark, name)
    assert len(merged.segments) == 1 and merged.removed(spark).count() == 0
    assert _answers(P.lookup_postings(merged, _index(spark, probes))) == want


def test_few_keys_open_few_buckets_and_many_leave_the_corpus_in_place(spark, odd_dir, odd_sets, name, monkeypatch):
    index = P.create_postings(store.corpus_digests(spark, odd_dir), name)
    asked = P.keyed_postings(_index(spark, sorted(odd_sets[1])))
    monkeypatch.setattr(P, "LISTED", 2)
    # shown in the plan only while Spark keeps the buckets apart; they are left out either way
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    small = plan(P._joined(index.postings(spark), asked.orderBy("key").limit(3), "key"))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    chosen, total = map(int, re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", small).groups())
    assert chosen <= 3 and total == P.FEWEST_BUCKETS
    monkeypatch.setattr(P, "FEW_KEYS", 0)
    large = plan(P._joined(index.postings(spark), asked.hint("merge"), "key"))
    corpus, _, probes = large.partition("\n   +- Sort") if "\n   +- Sort" in large else large.partition("\n      +- Sort")
    assert "Exchange" not in corpus and "Exchange hashpartitioning(key" in probes, large


def test_postings_are_keyed_in_place(spark):
    """A posting per key and digest takes many times the room of the digest, so none is moved to drop repeats."""
    made_up = ["48:ABCDEFGHIJ:abcdefgh", "96:ABCDEFGHIJ:abc", "48:ABC:abc", "3::"]
    keyed = P.keyed_postings(_index(spark, made_up))
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()
    found = [r.digest for r in keyed.distinct().collect()]
    assert keyed.count() == len(found)
    assert [found.count(d) for d in made_up] == [6, 4, 1, 1]
