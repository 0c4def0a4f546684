"""Digest validation, run collapsing and gram values against the plain-Python rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D
from ctph_spark.operators import index as I
from ctph_spark.sources.tables import load
from tests import reference as ref

ODD_DIGESTS = [
    None,
    "",
    " \t\r\n",
    "3::",
    "3:ABCDEF:ABC",
    "  48:ABCDEFGHIJ:abc\t\r\n",
    "3:ABC",
    "3:A:B:C",
    "x:ABC:DEF",
    "0:ABC:DEF",
    "007:ABCDEFGH:abc",
    "50:ABCDEFGH:abc",
    "9223372036854775807:ABCDEFGH:a",
    "9223372036854775808:ABCDEFGH:a",
    "99999999999999999999:A:B",
    "-3:ABC:DEF",
    "3:A!:B",
    "3:ABC:DEF,\"/tmp/x\"",
    "3:" + "A" * 65 + ":B",
    "3:" + "AB" * 32 + ":B",
    "3:ABC DEF:GH",
    "96:T3ZZdQ9tKteNv7QfpmZvpxYM7xD+d3bGVLl:lz6EmVYM7x0bGv",
]


def test_validation_matches_rules(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(ODD_DIGESTS)], "obs_id long, digest string")
    got = {r.obs_id: r for r in I.parse_digests(df).collect()}
    for i, raw in enumerate(ODD_DIGESTS):
        row = got[i]
        assert row.error == ref.digest_error(raw), raw
        if row.error is None:
            assert (row.block_size, row.sig, row.double_sig) == ref.parts(raw)
            assert row.digest == raw.strip(ref.TRIM)
        else:
            assert row.block_size is None and row.sig is None and row.double_sig is None


def test_sample_digest_grams(spark):
    digest = "24:eFGStrJ9u0/6vonZdkBQAVtY+AwKZq5eNDMSCvOXpmB:is0i8kBQt+AwfSD9C2kB"
    df = spark.createDataFrame([(1, digest)], "obs_id long, digest string")
    row = I.build_index(df).first()
    assert len(row.grams) == 37 and len(row.double_grams) == 14
    assert 767567221112 in row.grams and 278940274058 in row.double_grams
    assert row.grams == sorted(row.grams)
    assert row.grams == ref.grams("eFGStrJ9u0/6vonZdkBQAVtY+AwKZq5eNDMSCvOXpmB")


def test_known_gram_values(spark):
    # gram_values encodes the signature it is given; collapsing happens before it.
    df = spark.createDataFrame([("ABCDEFG",), ("ABCDEFH",), ("ABCDEFI",), ("///////",), ("+/+/+/+",)], "s string")
    vals = [r.g[0] for r in df.select(D.gram_values("s").alias("g")).collect()]
    assert vals == [348169375744, 348169375744, 352464343040, 2**40 - 1, ref.grams("+/+/+/+")[0]]
    assert ref.grams("///////") == []  # collapsed first, seven equal characters leave no window


def test_odd_table_index_matches_rules(spark, odd_dir):
    reports = load(spark, odd_dir, "file_hashes")
    parsed = {r.obs_id: r for r in I.parse_digests(reports).collect()}
    raw = {r.obs_id: r.digest for r in reports.select("obs_id", "digest").collect()}
    assert set(parsed) == set(raw)
    for obs_id, d in raw.items():
        assert parsed[obs_id].error == ref.digest_error(d)
    index = {r.obs_id: r for r in I.build_index(reports).collect()}
    assert set(index) == {k for k, d in raw.items() if ref.digest_error(d) is None}
    for obs_id, row in index.items():
        b, s, d = ref.parts(raw[obs_id])
        assert row.block_size == b
        assert row.grams == ref.grams(s)
        assert row.double_grams == ref.grams(d)


def test_normalize_laws(spark, odd_dir):
    norm = I.normalize_digests(load(spark, odd_dir, "file_hashes"))
    twice = norm.select(
        D.collapse_runs("sig_norm").alias("a"), "sig_norm", D.collapse_runs("double_sig_norm").alias("b"), "double_sig_norm"
    )
    assert twice.where((F.col("a") != F.col("sig_norm")) | (F.col("b") != F.col("double_sig_norm"))).count() == 0
    assert norm.where(F.col("sig_norm").rlike(r"(.)\1{3}")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aAb+", max_size=30))
def test_collapse_matches_rule(spark, s):
    got = spark.createDataFrame([(s,)], "s string").select(D.collapse_runs("s").alias("c")).first().c
    assert got == ref.collapse(s)


def test_text_grams_keep_order_and_runs(spark):
    df = spark.createDataFrame([("48:AAAAAAAB:abcdefg",)], "digest string").withColumn("obs_id", F.lit(1).cast("long"))
    df = df.select("obs_id", "digest", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("sha256", "string"), ("file_size", "long"), ("file_type", "string"), ("feed_id", "int"),
        ("first_seen", "timestamp"), ("ingested_at", "timestamp"), ("verdict", "string"), ("family_tag", "string")]])
    row = I.build_text_index(df).first()
    assert row.grams == ["AAAAAAA", "AAAAAAB"]
    assert row.double_grams == ["abcdefg"]


def test_line_ends_inside_a_digest_are_invalid(spark):
    rows = ["48\n:ABCDEFGHIJ:abc", "48:ABCDEFGHIJ\n:abc", "48:ABCDEFGHIJ:abc\u2028", "48:ABCDEFGHIJ:abc\n"]
    df = spark.createDataFrame([(n, r) for n, r in enumerate(rows)], "n int, digest string")
    got = [r.e for r in df.select("n", D.digest_error("digest").alias("e")).orderBy("n").collect()]
    assert got == ["block_size", "charset", "charset", None]


def test_largest_block_size_matches_itself(spark):
    from ctph_spark.operators import index as I
    from ctph_spark.operators import lookup as L

    index = I.digest_index(spark.createDataFrame([("9223372036854775807:ABC:JKLMNOPQ",)], "digest string"))
    assert [r.score for r in L.lookup_many(index, index).collect()] == [100]
