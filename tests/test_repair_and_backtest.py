"""Repaired digests, attribution of later digests and campaign weeks, against plain Python."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

import pytest

from ctph_spark.operators import index as I
from ctph_spark.operators import reports as R
from ctph_spark.operators.selfjoin import both_directions, self_pairs
from ctph_spark.plans import corpus, lookups, store
from ctph_spark.sources.tables import load
from tests import reference as ref


def _reports(spark, folder):
    return list({r.obs_id: r for r in load(spark, folder, "file_hashes").collect()}.values())


def _text(value) -> str:
    return (value or "").strip(ref.TRIM).lower()


def _valid(digest) -> str | None:
    return digest.strip(ref.TRIM) if ref.digest_error(digest) is None else None


def _most(counts: Counter):
    return min(counts, key=lambda d: (-counts[d], d)) if counts else None


def test_every_report_is_indexed_repaired_or_quarantined(spark, odd_dir):
    rows = _reports(spark, odd_dir)
    same_file = defaultdict(Counter)
    for r in rows:
        if r.sha256 is not None and _valid(r.digest):
            same_file[_text(r.sha256)][_valid(r.digest)] += 1
    want = {}
    for r in rows:
        if _valid(r.digest) is None:
            cut = _valid(r.digest.split(",")[0]) if r.digest else None
            other = _most(same_file[_text(r.sha256)]) if r.sha256 is not None else None
            want[r.obs_id] = (r.digest, cut or other, "path" if cut else "same_file" if other else "none")
    name = f"repaired_{uuid.uuid4().hex[:12]}"
    corpus.index_corpus(spark, odd_dir, name)
    for _ in range(2):
        got = corpus.repair_quarantined_digests(spark, odd_dir, name).collect()
        assert {r.obs_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
        index = store.named_index(spark, name)
        held = [r.obs_id for r in index.reports(spark).select("obs_id").collect()]
        left = [r.obs_id for r in index.quarantine(spark).collect()]
        assert Counter(held + left) == Counter(r.obs_id for r in rows)
        assert set(left) == {o for o, (_, _, source) in want.items() if source == "none"}


def test_repair_sources_in_order(spark):
    good, other = "3:abcdefgh:abcd", "3:zbcdefgh:abcd"
    rows = [
        (1, "AA ", good), (2, "aa", other), (3, "aa", other), (4, "Aa", None), (5, "aa", f'{good},"/tmp/x"'),
        (6, None, "bad"), (7, None, good), (8, "bb", ""), (9, "cc", f" {other} ,x,y"), (9, "cc", f" {other} ,x,y"),
    ]
    got = R.repaired_digests(spark.createDataFrame(rows, "obs_id bigint, sha256 string, digest string")).collect()
    assert sorted((r.obs_id, r.repaired_digest, r.source) for r in got if r.repaired_digest) == [
        (4, other, "same_file"), (5, good, "path"), (9, other, "path"),
    ]
    assert sorted(r.obs_id for r in got if r.source == "none") == [6, 8]


@pytest.mark.parametrize("at", [lookups.BACKTEST_AT, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)])
def test_backtest_uses_earlier_reports_only(spark, odd_dir, at):
    naive = at.astimezone().replace(tzinfo=None)
    tags, early_tags, early = defaultdict(Counter), defaultdict(Counter), set()
    for r in _reports(spark, odd_dir):
        d = _valid(r.digest)
        if d is None:
            continue
        before = r.ingested_at is not None and r.ingested_at < naive
        if before:
            early.add(d)
        if _text(r.family_tag):
            tags[d][_text(r.family_tag)] += 1
            if before:
                early_tags[d][_text(r.family_tag)] += 1
    arrived = {d: _most(c) for d, c in tags.items() if d not in early}
    near = defaultdict(list)
    digests = spark.createDataFrame([(d,) for d in {*early_tags, *arrived}], "digest string")
    for c, p, score in both_directions(self_pairs(I.digest_index(digests))).collect():
        if c in early_tags and p in arrived:
            near[p].append((-score, c))
    test, told, right = Counter(arrived.values()), Counter(), Counter()
    for p, found in near.items():
        votes = Counter()
        for neg, c in sorted(found)[: lookups.KNN_NEIGHBOURS]:
            votes[_most(early_tags[c])] -= neg
        told[_most(votes)] += 1
        right[_most(votes)] += _most(votes) == arrived[p]
    want = {
        t: (test[t], told[t], right[t], right[t] / told[t] if told[t] else None, right[t] / test[t] if test[t] else None)
        for t in set(test) | set(told)
    }
    got = lookups.family_attribution_backtest(spark, odd_dir, at).collect()
    assert {r.family_tag: tuple(r)[1:] for r in got} == want and len(got) == len(want)
