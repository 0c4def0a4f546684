"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from ctph_spark.llm import negatives


def plain(rows, anchors):
    """Every other row scored and sorted for each anchor."""
    out = set()
    for a in anchors:
        _, label, x = next(r for r in rows if r[0] == a)
        ordered = sorted((-int(np.dot(x, y)), n, other) for n, other, y in rows if n != a)
        for p, positive, _ in [o for o in ordered if o[2] == label][:5]:
            fit = [(s, n) for s, n, other in ordered if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out |= {(a, positive, rank, n, -p, -s) for rank, (s, n) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("tile, block", [(2000, 20_000), (7, 5)])
def test_every_negative_is_found(spark, monkeypatch, tile, block):
    """Close groups, ties, a short vector and rows that take no part; also in small tiles and several blocks."""
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(0, 40, (20, 36)), 12, axis=0) + rng.normal(0, 15, (240, 36))
    x[7], x[9] = x[8], x[8]
    rows = [(n, n % 3, np.floor(v).tolist()) for n, v in enumerate(x)]
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None] * 36), (903, 1, [float("nan")] * 36), (None, 1, rows[0][2])]
    df = spark.createDataFrame([*rows, *odd, (904, 1, [50.0])], "id bigint, label int, vector array<double>")
    anchors = [*range(0, 240, 20), 8]
    asked = spark.createDataFrame([(a,) for a in [*anchors, 8, 901, 5000]], "id bigint")
    got = [tuple(r) for r in negatives.hard_negatives(df, asked).collect()]
    want = plain([*rows, (904, 1, [50.0] + [0.0] * 35)], anchors)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_no_rows(spark):
    none = spark.createDataFrame([], "id bigint, label int, vector array<double>")
    assert negatives.hard_negatives(none, none).count() == 0
