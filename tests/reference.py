"""Plain-Python statements of the rules, written independently of the Spark code.

They are slow and simple on purpose: validation with ``re``, grams with the
standard ``base64`` module, LCS with the textbook dynamic program, and
components with union-find.
"""

from __future__ import annotations

import base64
import re

TRIM = " \t\r\n"


def digest_error(raw):
    if raw is None:
        return "null"
    t = raw.strip(TRIM)
    if t == "":
        return "empty"
    parts = t.split(":")
    if len(parts) != 3:
        return "fields"
    if not re.fullmatch(r"[0-9]{1,19}", parts[0]) or not (1 <= int(parts[0]) <= 2**63 - 1):
        return "block_size"
    if not all(re.fullmatch(r"[A-Za-z0-9+/]*", p) for p in parts[1:]):
        return "charset"
    if any(len(p) > 64 for p in parts[1:]):
        return "length"
    return None


def parts(raw):
    t = raw.strip(TRIM)
    b, s, d = t.split(":")
    return int(b), s, d


def collapse(sig: str) -> str:
    out = []
    for ch in sig:
        if len(out) >= 3 and out[-1] == out[-2] == out[-3] == ch:
            continue
        out.append(ch)
    return "".join(out)


def grams(sig: str) -> list[int]:
    s = collapse(sig)
    vals = set()
    for i in range(len(s) - 6):
        raw = base64.b64decode(s[i : i + 7] + "=")
        vals.add(int.from_bytes(raw[:5], "little"))
    return sorted(vals)


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def substrings7(s: str) -> set[str]:
    return {s[i : i + 7] for i in range(len(s) - 6)}


def _part(a: str, b: str, scale: int) -> int:
    if not (substrings7(a) & substrings7(b)):
        return 0
    n = len(a) + len(b)
    d = n - 2 * lcs(a, b)
    t = 100 - (100 * ((64 * d) // n)) // 64
    return min(t, (scale // 3) * min(len(a), len(b)))


def score(x: str, y: str) -> int:
    bx, sx, dx = parts(x)
    by, sy, dy = parts(y)
    sx, dx, sy, dy = collapse(sx), collapse(dx), collapse(sy), collapse(dy)
    if bx == by:
        if sx == sy and dx == dy:
            return 100
        return max(_part(sx, sy, bx), _part(dx, dy, 2 * bx))
    if bx == 2 * by:
        return _part(sx, dy, bx)
    if by == 2 * bx:
        return _part(dx, sy, by)
    return 0


def brute_force_matches(corpus: set[str], probes: set[str]) -> dict[tuple[str, str], int]:
    """Score every corpus/probe pair; keep scores of at least 1."""
    out = {}
    for p in probes:
        for c in corpus:
            s = score(c, p)
            if s >= 1:
                out[(c, p)] = s
    return out


def components(nodes, edges) -> dict[str, str]:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}
