"""Content hashing: known digests, the Spark columns, and edge inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ctph_spark.functions.ctph import digest_bytes, hash_content, hash_text
from ctph_spark.sources.tables import load

SENTENCE = "Also called fuzzy hashes, Ctph can match inputs that have homologies."


def test_known_digests():
    assert digest_bytes(SENTENCE.encode()) == "3:AXGBicFlgVNhBGcL6wCrFQEv:AXGHsNhxLsr2C"
    assert digest_bytes(SENTENCE.replace("Ctph", "CTPH").encode()) == "3:AXGBicFlIHBGcL6wCrFQEv:AXGH6xLsr2C"
    assert digest_bytes(b"") == "3::"


def test_spark_columns_match_function(spark):
    # made-up byte strings for the test, including empty, null and non-ASCII text
    texts = [SENTENCE, "", None, "héllo wörld " * 500, "x" * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = df.select("id", hash_text("t").alias("d"), hash_content(F.encode("t", "UTF-8")).alias("b")).collect()
    for r in rows:
        t = texts[r.id]
        want = None if t is None else digest_bytes(t.encode("utf-8"))
        assert r.d == want and r.b == want


def test_document_zero(spark, sf_mid):
    docs = load(spark, sf_mid, "documents").where("doc_id = 0").select(hash_text("text").alias("d"))
    assert docs.first().d == "96:T3ZZdQ9tKteNv7QfpmZvpxYM7xD+d3bGVLl:lz6EmVYM7x0bGv"


def test_digest_shape_and_signature_caps():
    for n in (1, 100, 5000, 200000):
        d = digest_bytes(os.urandom(n))
        b, s, dd = d.split(":")
        assert int(b) % 3 == 0 and len(s) <= 64 and len(dd) <= 32
