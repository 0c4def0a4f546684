"""An index stored under a name: lookups, merges and streams share it."""

from __future__ import annotations

import uuid

import pytest
from ctph_spark.operators import index as I
from ctph_spark.operators.selfjoin import _divided, salted_self_pairs, self_pairs
from ctph_spark.plans import lookups, store
from ctph_spark.sources.tables import load


@pytest.fixture
def name() -> str:
    return f"index_{uuid.uuid4().hex[:12]}"


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def _answers(df) -> dict[tuple[str, str], int]:
    return {(r.corpus_digest, r.probe_digest): r.score for r in df.collect()}


def test_changed_table_behind_an_address_is_noticed(spark, odd_dir, tmp_path):
    reports = load(spark, odd_dir, "file_hashes")
    folder = tmp_path.as_uri()
    reports.limit(40).write.parquet(f"{folder}/file_hashes.parquet")
    few = store.corpus_digests(spark, folder).count()
    reports.write.mode("append").parquet(f"{folder}/file_hashes.parquet")
    assert store.corpus_digests(spark, folder).count() == I.distinct_digests(reports).count() > few


@pytest.mark.parametrize(("hot_from", "shares"), [(1, 3), (10, 4), (10**9, 2)])
def test_salted_pairs_equal_plain_pairs(spark, odd_dir, hot_from, shares):
    index = store.corpus_digests(spark, odd_dir)
    assert _rows(salted_self_pairs(index, hot_from, shares)) == _rows(self_pairs(index))


def test_hot_grams_copy_digests_along_one_line_only(spark):
    members = spark.range(40).selectExpr("id", "named_struct('cold', id >= 30, 'least', 0L) AS hub")
    left, right = _divided(members, 16)
    assert left.count() == right.count() == 30 * 4 + 10
    met = left.withColumnRenamed("id", "a").join(right.withColumnRenamed("id", "b"), ["hub", "row", "column"])
    assert met.count() == met.select("a", "b").distinct().count() == 30 * 30 + 10 * 10
