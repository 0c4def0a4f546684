"""The 0-100 score: fixed cases, the Spark column, and random signatures against the DP reference."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ctph_spark.functions.score import score_digest_strings, similarity
from tests import reference as ref

CASES = [
    ("48:ABCDEFGHIJ:abc", "48:ABCDEFGHIJ:abc", 100),
    ("48:ABC:JKLMNOPQ", "48:ABC:JKLMNOPQ", 100),
    ("3:AB:A", "3:AB:A", 100),
    ("48:ABCDEFGHIJ:abc", "48:ABCDEFGxyz:def", 71),
    ("48:abc:KLMNOPQRST", "48:def:KLMNOPQRSz", 91),
    ("96:ABCDEFGHIJ:abc", "48:xyz:ABCDEFGHIJ", 100),
    ("48:xyz:ABCDEFGHIJ", "96:ABCDEFGHIJ:abc", 100),
    ("192:ABCDEFGHIJ:ABCDEFGHIJ", "48:ABCDEFGHIJ:ABCDEFGHIJ", 0),
    ("48:ABCDEFGHIJ:abc", "48:xyz:ABCDEFGHIJ", 0),
    ("48:ABCDEFG:a", "48:ABCDEFz:b", 0),
    ("48:ABCDEFG:a", "48:ABCDEFH:b", 0),
    ("48:abAAAAcd:x", "48:abAAAAAcd:y", 100),
    ("3:AAAAB:C", "3:AAAAAB:C", 100),
    ("3:AXGBicFlgVNhBGcL6wCrFQEv:AXGHsNhxLsr2C", "3:AXGBicFlIHBGcL6wCrFQEv:AXGH6xLsr2C", 22),
    ("3221225472:ABCDEFGHIJ:abc", "1610612736:xyz:ABCDEFGHIJ", 100),
    ("9223372036854775806:ABCDEFGHIJ:abc", "4611686018427387903:xyz:ABCDEFGHIJ", 100),
]


def test_fixed_cases_numpy_and_reference():
    a = [c[0] for c in CASES]
    b = [c[1] for c in CASES]
    want = [c[2] for c in CASES]
    assert list(score_digest_strings(a, b)) == want
    assert list(score_digest_strings(b, a)) == want
    assert [ref.score(x, y) for x, y in zip(a, b)] == want


def test_fixed_cases_spark(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in CASES], "a string, b string")
    got = [r.s for r in df.select(similarity("a", "b").alias("s")).collect()]
    assert got == [c[2] for c in CASES]


sigs = st.text(alphabet="ABCab+", min_size=0, max_size=64)
sizes = st.sampled_from([3, 6, 12, 24, 48])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(sizes, sigs, sigs, sizes, sigs, sigs), min_size=1, max_size=20))
def test_random_pairs_match_reference(rows):
    xs = [f"{b}:{s}:{d}" for b, s, d, *_ in rows]
    ys = [f"{b}:{s}:{d}" for *_, b, s, d in rows]
    got = score_digest_strings(xs, ys)
    want = np.array([ref.score(x, y) for x, y in zip(xs, ys)])
    assert (got == want).all()
    assert (got == score_digest_strings(ys, xs)).all()
    assert ((got >= 0) & (got <= 100)).all()
