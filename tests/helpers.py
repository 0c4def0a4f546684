"""Shared test helpers: valid digests of a table and exhaustive matching."""

from __future__ import annotations

from ctph_spark.sources.tables import load
from tests import reference as ref


def exhaustive_matches(corpus: set[str], probes: set[str]) -> dict[tuple[str, str], int]:
    """Every corpus/probe pair scored by the plain rules, block-size test first to keep it quick."""
    parsed = {d: ref.parts(d) for d in corpus | probes}
    out = {}
    for p in probes:
        bp = parsed[p][0]
        for c in corpus:
            bc = parsed[c][0]
            if bc == bp or bc == 2 * bp or bp == 2 * bc:
                s = ref.score(c, p)
                if s >= 1:
                    out[(c, p)] = s
    return out


def valid_digests(spark, folder: str, table: str) -> set[str]:
    raw = [r.digest for r in load(spark, folder, table).select("digest").collect()]
    return {d.strip(ref.TRIM) for d in raw if ref.digest_error(d) is None}
