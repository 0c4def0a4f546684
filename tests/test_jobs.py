"""Whole jobs: known figures on the document table and the laws the jobs promise."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F
from ctph_spark.operators import index as I
from ctph_spark.plans import  content, corpus, lookups, store
from ctph_spark.sources.tables import load
from tests import reference as ref
from tests.helpers import exhaustive_matches


def test_document_pairs_figures(spark, sf_mid):
    hashed = content.hash_documents(spark, sf_mid).where(F.col("digest").isNotNull())
    assert hashed.select("digest").distinct().count() == 927
    from ctph_spark.operators.selfjoin import self_pairs

    rows = self_pairs(I.digest_index(hashed)).collect()
    scores = [r.score for r in rows]
    assert len(rows) == 62 and sum(scores) == 4483 and min(scores) == 26 and max(scores) == 96


def test_document_probe_figures(spark, sf_small):
    rows = content.document_probe_lookup(spark, sf_small).collect()
    assert len(rows) == 23
    assert sum(r.corpus_digest == r.probe_digest for r in rows) == 20


def test_document_similarity_pairs_cover_identical_texts(spark, sf_small):
    docs = load(spark, sf_small, "documents").collect()
    by_text = defaultdict(list)
    for d in docs:
        if d.text is not None:
            by_text[d.text].append(d.doc_id)
    pairs = {(r.doc_a, r.doc_b): r.score for r in content.document_similarity_pairs(spark, sf_small).collect()}
    for ids in by_text.values():
        ids = sorted(ids)
        for i in range(len(ids)):
            for j in range(i + 1, len(ids)):
                assert pairs[(ids[i], ids[j])] == 100
    assert all(a < b for a, b in pairs)


def test_index_corpus_covers_every_report_once(spark, odd_dir):
    index = corpus.index_corpus(spark, odd_dir)
    quarantine = store.quarantined_reports(load(spark, odd_dir, "file_hashes"))
    ids = [r.obs_id for r in index.select("obs_id").collect()] + [r.obs_id for r in quarantine.select("obs_id").collect()]
    assert len(ids) == len(set(ids)) == load(spark, odd_dir, "file_hashes").select("obs_id").distinct().count()


def test_text_index_lookup_is_raw_substring_rule(spark, odd_dir, odd_sets, odd_truth):
    corpus_set, probes = odd_sets
    got = {(r.corpus_digest, r.probe_digest): r.score for r in lookups.text_index_lookup(spark, odd_dir).collect()}
    assert set(got) <= set(odd_truth)

    def subs(d):
        b, s, dd = ref.parts(d)
        return {(b, x) for x in ref.substrings7(s)} | {(2 * b, x) for x in ref.substrings7(dd)}

    want = {k: v for k, v in odd_truth.items() if subs(k[0]) & subs(k[1])}
    assert got == want


def test_trusted_and_watchlist_lookups(spark, odd_dir, odd_truth):
    feeds = {r.feed_id for r in load(spark, odd_dir, "source_feeds").collect() if r.trust_level >= 4}
    trusted = {
        r.digest.strip(ref.TRIM)
        for r in load(spark, odd_dir, "file_hashes").collect()
        if r.feed_id in feeds and ref.digest_error(r.digest) is None
    }
    got = {(r.corpus_digest, r.probe_digest) for r in lookups.lookup_trusted_feeds(spark, odd_dir).collect()}
    assert got == {k for k in odd_truth if k[0] in trusted}
    corpus_set = {
        r.digest.strip(ref.TRIM) for r in load(spark, odd_dir, "file_hashes").collect() if ref.digest_error(r.digest) is None
    }
    entries = [r for r in load(spark, odd_dir, "watchlist").collect() if r.active and ref.digest_error(r.digest) is None]
    truth = exhaustive_matches(corpus_set, {e.digest.strip(ref.TRIM) for e in entries})
    want = {(e.watch_id, c): s for e in entries for (c, p), s in truth.items() if p == e.digest.strip(ref.TRIM)}
    assert {(r.watch_id, r.corpus_digest): r.score for r in lookups.lookup_watchlist(spark, odd_dir).collect()} == want
