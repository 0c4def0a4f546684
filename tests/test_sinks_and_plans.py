"""Stored tables (refuse, overwrite, round trip) and the shape of the physical plans."""

from __future__ import annotations

import os
import tempfile

import pytest

from ctph_spark.operators import candidates as C
from ctph_spark.operators import index as I
from ctph_spark.operators import lookup as L
from ctph_spark.plans import corpus, lookups, store
from ctph_spark.sources import sinks
from ctph_spark.sources.tables import SchemaMismatch, load, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_save_index_round_trip_and_refusal(spark, odd_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="ctph-save-"), "index")
    back = corpus.save_index(spark, odd_dir, target=target)
    want = I.build_index(load(spark, odd_dir, "file_hashes"))
    assert back.schema == want.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    before = sorted(os.listdir(target))
    with pytest.raises(sinks.TargetExists):
        corpus.save_index(spark, odd_dir, target=target)
    assert sorted(os.listdir(target)) == before
    again = corpus.save_index(spark, odd_dir, target=target, mode="overwrite")
    assert again.count() == want.count()


def test_grams_are_not_moved_to_order_the_index(spark, odd_dir):
    index = I.build_index(load(spark, odd_dir, "file_hashes"))
    ordered = store.in_order(index)
    above, _, moved = _plan(ordered).partition("Exchange rangepartitioning")
    assert "grams" in above and moved and "grams" not in moved
    assert ordered.schema == index.schema


def test_failed_write_leaves_no_table(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="ctph-fail-"), "t")
    bad = spark.range(10).selectExpr("assert_true(id < 5) AS x")
    with pytest.raises(Exception):
        sinks.save_table(bad, target)
    assert not os.path.exists(target)


def test_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="ctph-schema-")
    path = os.path.join(folder, "file_hashes.parquet")
    spark.range(3).selectExpr("id AS obs_id", "'x' AS sha256").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="digest"):
        read_table(spark, path, "file_hashes")
    path2 = os.path.join(folder, "other.parquet")
    spark.range(3).selectExpr("CAST(id AS STRING) AS obs_id").write.parquet(path2)
    with pytest.raises(SchemaMismatch, match="obs_id"):
        read_table(spark, path2, "file_hashes")


def test_index_building_stays_in_the_jvm(spark, odd_dir):
    plan = _plan(I.build_index(load(spark, odd_dir, "file_hashes")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_windows_do_not_read_each_character_again(spark, odd_dir):
    plan = _plan(I.build_index(load(spark, odd_dir, "file_hashes")))
    assert "zip_with" in plan and "element_at" not in plan


def test_lookup_plan(spark, odd_dir):
    corpus_index = I.digest_index(load(spark, odd_dir, "file_hashes"))
    probes = I.digest_index(load(spark, odd_dir, "lookup_requests"))
    plan = _plan(L.lookup_many(corpus_index, probes))
    assert plan.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    hinted = C.candidates_postings(corpus_index, probes)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in hinted  # the join is left to adaptive execution


def test_single_lookup_prunes_block_sizes(spark, odd_dir):
    digests = store.corpus_index(spark, odd_dir).digests(spark)
    q = L.lookup_one(spark, digests, "48:ABCDEFGHIJ:abc")
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(block_size, [24,48,96])" in text or "In(block_size, [48,96,24])" in text


def test_many_probe_postings_are_not_broadcast(spark, tmp_path):
    """A small request table becomes dozens of postings a digest, which must not be gathered in one process."""
    from pyspark.sql import functions as F

    text = F.substring(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 512))), 1, 60)  # digests made up for the test
    spark.range(3000).select(F.concat(F.lit("48:"), text, F.lit(":abcdefgh")).alias("digest")).write.parquet(f"{tmp_path}/probes")
    probes = I.digest_index(spark.read.parquet(f"{tmp_path}/probes"))
    probes.write.parquet(f"{tmp_path}/corpus")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "400k")
    try:
        plan = _plan(C.candidates_postings(spark.read.parquet(f"{tmp_path}/corpus"), probes))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not [x for x in plan.splitlines() if "BroadcastHashJoin" in x and "gram" in x]


def test_text_postings_are_not_broadcast(spark, tmp_path):
    """A few digests become many substrings, on both sides of the join."""
    from pyspark.sql import functions as F

    spark.range(300).select(F.concat(F.lit("48:ABCDEFGHIJ"), "id", F.lit(":abc")).alias("digest")).write.parquet(f"{tmp_path}/digests")
    digests = spark.read.parquet(f"{tmp_path}/digests")  # digests made up for the test
    plan = _plan(C.meeting_pairs(digests, digests, lookups._text_postings))
    assert not [x for x in plan.splitlines() if "BroadcastHashJoin" in x and "gram" in x]


def test_probe_digests_are_named_from_a_stored_table(spark, odd_dir):
    """The request table tells little about the size of its distinct digests, so the join must not go by it."""
    probes = I.digest_index(load(spark, odd_dir, "lookup_requests"))
    pairs = C.candidates_postings(store.corpus_digests(spark, odd_dir), probes)
    assert not [f for f in pairs.inputFiles() if "lookup_requests" in f]


def test_well_packed_postings_are_counted_before_they_are_gathered(spark, tmp_path, monkeypatch):
    """Files of postings are far smaller than the postings in memory, so their size must not decide."""
    monkeypatch.setattr(C, "MANY_POSTINGS", 1000)
    spark.range(300).selectExpr("concat('48:ABCDEFGHIJ', id, ':abc') AS digest").write.parquet(f"{tmp_path}/digests")
    digests = I.digest_index(spark.read.parquet(f"{tmp_path}/digests"))  # digests made up for the test
    plan = _plan(C.candidates_postings(digests, digests))
    assert not [x for x in plan.splitlines() if "BroadcastHashJoin" in x and "gram" in x]
    few = _plan(C.candidates_postings(digests, digests.limit(1)))
    assert [x for x in few.splitlines() if "BroadcastHashJoin" in x and "gram" in x]
