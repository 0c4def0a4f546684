"""The 0-100 similarity score of two fuzzy digests.

Rules, for digests x and y with block sizes bx and by:

1. 0 unless the block sizes are equal or one is twice the other.
2. Runs of four or more equal characters are collapsed to three. If block
   sizes and both collapsed signatures are equal, the score is 100.
3. Each pair of collapsed signatures a, b at a common scale s (the signature
   sits at the block size, the double signature at twice it) scores 0 when
   they share no 7-character substring; otherwise with n = len(a) + len(b)
   and d = n - 2 * LCS(a, b) (longest common subsequence),
   t = 100 - (100 * ((64 * d) div n)) div 64, capped at (s div 3) * min(len a, len b).
4. The score is the largest t.

The scorer works on whole Arrow batches: LCS uses the bit-parallel
recurrence of Hyyro (2004) on uint64 words, run for all pairs of a batch at
once, and the shared-substring test compares 42-bit window codes in bulk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ctph_spark.functions import digest as D

_WIDTH = 64  # longest signature
_GRAM = D.GRAM_WIDTH
_BATCH = 4096  # pairs compared at once; bounds the window-equality cube

# ASCII code -> 6-bit base64 value (A-Z a-z 0-9 + /); other codes map to 0.
_B64_VALUE = np.zeros(256, dtype=np.int64)
for _i, _ch in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"):
    _B64_VALUE[ord(_ch)] = _i


def _codes(sigs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad signatures into a (P, 64) array of 6-bit values plus their lengths."""
    lengths = np.fromiter((len(s) for s in sigs), dtype=np.int64, count=len(sigs))
    if len(sigs) == 0:
        return np.zeros((0, _WIDTH), dtype=np.int64), lengths
    raw = "".join(s.ljust(_WIDTH, "A") for s in sigs).encode("ascii")
    codes = _B64_VALUE[np.frombuffer(raw, dtype=np.uint8)].reshape(len(sigs), _WIDTH)
    return codes, lengths


def _lcs(a: np.ndarray, la: np.ndarray, b: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Longest common subsequence lengths of each row pair (bit-parallel)."""
    p = a.shape[0]
    rows = np.arange(p)
    masks = np.zeros((p, 64), dtype=np.uint64)
    for j in range(_WIDTH):
        live = j < la
        if not live.any():
            break
        bit = np.uint64(1) << np.uint64(j)
        r = rows[live]
        masks[r, a[live, j]] |= bit
    v = np.full(p, np.iinfo(np.uint64).max, dtype=np.uint64)
    for j in range(_WIDTH):
        live = j < lb
        if not live.any():
            break
        u = v & masks[rows, b[:, j]]
        nv = (v + u) | (v - u)
        v = np.where(live, nv, v)
    low = np.where(
        la >= 64,
        np.iinfo(np.uint64).max,
        (np.uint64(1) << np.minimum(la, 63).astype(np.uint64)) - np.uint64(1),
    ).astype(np.uint64)
    return la - np.bitwise_count(v & low).astype(np.int64)


def _window_codes(codes: np.ndarray, lengths: np.ndarray, sentinel: int) -> np.ndarray:
    """42-bit codes of every 7-character window; ``sentinel`` where no window exists."""
    n_win = _WIDTH - _GRAM + 1
    acc = np.zeros((codes.shape[0], n_win), dtype=np.int64)
    for k in range(_GRAM):
        acc = (acc << 6) | codes[:, k : k + n_win]
    starts = np.arange(n_win)
    return np.where(starts[None, :] + _GRAM <= lengths[:, None], acc, sentinel)


def _shares_window(a, la, b, lb) -> np.ndarray:
    wa = _window_codes(a, la, -1)
    wb = _window_codes(b, lb, -2)
    out = np.zeros(a.shape[0], dtype=bool)
    for lo in range(0, a.shape[0], _BATCH):
        hi = lo + _BATCH
        out[lo:hi] = (wa[lo:hi, :, None] == wb[lo:hi, None, :]).any(axis=(1, 2))
    return out


def _part_scores(sa: list[str], sb: list[str], cap_factor: np.ndarray) -> np.ndarray:
    a, la = _codes(sa)
    b, lb = _codes(sb)
    out = np.zeros(a.shape[0], dtype=np.int64)
    shared = np.flatnonzero(_shares_window(a, la, b, lb))
    if shared.size == 0:
        return out
    # LCS only for the pairs that share a substring; the rest score 0.
    a, la, b, lb, cap = a[shared], la[shared], b[shared], lb[shared], cap_factor[shared]
    lcs = _lcs(a, la, b, lb)
    n = la + lb
    d = n - 2 * lcs
    t = 100 - (100 * ((64 * d) // n)) // 64
    out[shared] = np.minimum(t, cap * np.minimum(la, lb))
    return out


def _cap_factor(scale_half_or_full: np.ndarray, doubled: bool) -> np.ndarray:
    """min(s div 3, 100) for s = block size, or s = 2 x block size when ``doubled``.

    Clipping at 100 keeps the arithmetic in range and cannot change a capped
    score, which never exceeds 100.
    """
    b = scale_half_or_full
    if doubled:
        return np.where(b >= 150, 100, (2 * np.minimum(b, 150)) // 3)
    return np.minimum(b // 3, 100)


def score_normalized(
    bs1: np.ndarray, s1: list[str], d1: list[str], bs2: np.ndarray, s2: list[str], d2: list[str]
) -> np.ndarray:
    """Scores of row-aligned digests given as block sizes and collapsed signatures."""
    bs1 = np.asarray(bs1, dtype=np.int64)
    bs2 = np.asarray(bs2, dtype=np.int64)
    p = bs1.shape[0]
    out = np.zeros(p, dtype=np.int64)
    same = bs1 == bs2
    # one is twice the other, written without overflowing 2 x block size
    first_double = (bs1 % 2 == 0) & (bs1 // 2 == bs2)
    second_double = (bs2 % 2 == 0) & (bs2 // 2 == bs1)

    s1a, d1a = np.asarray(s1, dtype=object), np.asarray(d1, dtype=object)
    s2a, d2a = np.asarray(s2, dtype=object), np.asarray(d2, dtype=object)

    idx = np.flatnonzero(same)
    if idx.size:
        ident = (s1a[idx] == s2a[idx]) & (d1a[idx] == d2a[idx])
        sig = _part_scores(list(s1a[idx]), list(s2a[idx]), _cap_factor(bs1[idx], False))
        dbl = _part_scores(list(d1a[idx]), list(d2a[idx]), _cap_factor(bs1[idx], True))
        out[idx] = np.where(ident, 100, np.maximum(sig, dbl))
    idx = np.flatnonzero(first_double)
    if idx.size:
        # x's signature and y's double signature both sit at scale bs1
        out[idx] = _part_scores(list(s1a[idx]), list(d2a[idx]), _cap_factor(bs1[idx], False))
    idx = np.flatnonzero(second_double)
    if idx.size:
        out[idx] = _part_scores(list(d1a[idx]), list(s2a[idx]), _cap_factor(bs2[idx], False))
    return out


@F.pandas_udf(IntegerType())
def _score_udf(
    bs1: pd.Series, s1: pd.Series, d1: pd.Series, bs2: pd.Series, s2: pd.Series, d2: pd.Series
) -> pd.Series:
    frame = pd.DataFrame({"bs1": bs1, "s1": s1, "d1": d1, "bs2": bs2, "s2": s2, "d2": d2})
    ok = frame.notna().all(axis=1).to_numpy()
    result = pd.Series(pd.array([None] * len(frame), dtype="Int32"))
    if ok.any():
        f = frame[ok]
        scores = score_normalized(
            f["bs1"].to_numpy(dtype=np.int64), f["s1"].tolist(), f["d1"].tolist(),
            f["bs2"].to_numpy(dtype=np.int64), f["s2"].tolist(), f["d2"].tolist(),
        )
        result[ok] = scores.astype(np.int32)
    return result


# Marked nondeterministic so the optimizer evaluates it once per row instead
# of copying it into every filter and projection that reads the score.
_score = _score_udf.asNondeterministic()


def similarity(digest_a: Column | str, digest_b: Column | str) -> Column:
    """Score column for two valid digest columns (trimmed or not)."""
    bs_a, sig_a, dsig_a = D.parsed_parts(digest_a)
    bs_b, sig_b, dsig_b = D.parsed_parts(digest_b)
    return _score(
        bs_a, D.collapse_runs(sig_a), D.collapse_runs(dsig_a),
        bs_b, D.collapse_runs(sig_b), D.collapse_runs(dsig_b),
    )


def score_digest_strings(a: list[str], b: list[str]) -> np.ndarray:
    """Pure-Python entry to the scorer for lists of valid digests (tests, small tools)."""
    import re

    def split(ds):
        bs, s, d = [], [], []
        for x in ds:
            p = x.strip(D.TRIM_CHARS).split(":")
            bs.append(int(p[0]))
            s.append(re.sub(r"(.)\1{3,}", r"\1\1\1", p[1]))
            d.append(re.sub(r"(.)\1{3,}", r"\1\1\1", p[2]))
        return np.array(bs, dtype=np.int64), s, d

    b1, s1, d1 = split(a)
    b2, s2, d2 = split(b)
    return score_normalized(b1, s1, d1, b2, s2, d2)
