"""The corpus operators on small rows that each test builds, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from ctph_spark.llm import codes, language, mixing, overlap, pieces, repeats, shards, tokens, urls, vectors
from ctph_spark.session import work_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ran", "vel", "dor", "pin", "gum")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, repeated rows, nulls, empty and unusual texts."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [base, base, base.replace("karan", "xx", 1), base + " tail", prose(3, 80) + passage, passage + prose(4, 90)]
    texts += [None, "", "  \n", "one two", "One TWO", "日本語 🙂 ▁x\t\t y", "a" * 3000, prose(5, 4000), "12 34 !!"]
    docs = [(n, t, "xx" if n % 2 else None, f"s{n % 3}" if n % 5 else None, len(t or "")) for n, t in enumerate(texts)]
    return docs + [docs[4], (None, "no id at all", None, "s1", 12), (None, base, "xx", "s1", 5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_shards_keep_equal_texts_together_and_number_all_rows(docs, rows):
    got = shards.assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    slots, by_text = collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        by_text[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sum(r["size"] for r in got) == sum(len((t or "").encode()) + 1 for _, t, *_ in rows)


def test_cuts_have_the_smallest_largest_shard():
    assert shards.minimax_cuts([1, 2, 3, 4, 5, 6, 7, 8, 9], 3)[0] == 5
    assert shards.minimax_cuts([], 3) == [0, 0, 0]
    assert shards.oversized({1: 50, 2: 10, 3: 10, 4: 10}, 4) == [1]


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert collections.Counter((r.doc_id, r["size"]) for r in got) == collections.Counter((d, size(t)) for d, t, *_ in rows)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(size(t) for _, t, *_ in rows))
    assert all(0 <= r.copies <= 2 and r.target <= 2 * r.source_size + 1e-6 for r in got)
    again = mixing.mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_knapsack_finds_the_nearest_sum():
    assert sum(n * t for n, t in zip([3, 5, 7], mixing.knapsack([3, 5, 7], [2, 1, 1], 16), strict=True)) == 15
    assert mixing.knapsack([4], [10], 7) == [1]


def test_token_shards_round_trip(spark, docs, rows):
    path, file = work_dir(spark, "test-shards"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    special = [(50, "a  <|endoftext|> b", None, None, 0), (51, "<|endoftext|>", None, None, 0)]
    rows, docs = rows + special, docs.unionByName(spark.createDataFrame(special, DOCS))
    tokens.write_token_shards(docs, path, file, shard_ids=500)
    plain = Tokenizer.from_file(file)
    want = [(d, [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for d, t, *_ in rows]
    got = sorted(tokens.shard_digests(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == collections.Counter((d, len(i), crc(i)) for d, i in want)
    found = tokens.fetch_ids(spark, path, [3, 4, 99]).collect()
    assert sorted((r.doc_id, r.ids) for r in found) == sorted((d, i) for d, i in want if d in (3, 4))


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**60), 2**60, 5000))
    assert sorted(tokens.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_pieces_follow_the_library_and_decode(docs, rows):
    coder, plain = pieces.PieceCoder(pieces.piece_model()), SentencePieceProcessor(model_file=pieces.piece_model())
    texts = [t for _, t, *_ in rows if t and "▁" not in t]
    assert [i.tolist() for i in coder.encode(texts, list(range(len(texts))))] == plain.encode(texts)
    one, two = (coder.encode(texts, [0] * len(texts), 0.3, seed) for seed in (1, 2))
    assert any(a.tolist() != b.tolist() for a, b in zip(one, two, strict=True))
    assert all(r.restored for r in pieces.segment_texts(docs, pieces.piece_model()).collect())


def test_language_is_learned(spark):
    soft, hard = ["alo mira suena", "lima roa nuema"], ["strk grzt pfhl", "krx brtz schk"]
    rows = [(n, " ".join([(soft, hard)[n % 2][n % 4 // 2]] * 9), ("soft", "hard")[n % 2]) for n in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, "soft"), (91, "12 !", "soft"), (92, "", None)], "doc_id bigint, text string, lang string")
    got = language.add_language(docs, language.train_language_model(docs)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.lang_score <= 1 for r in got)


def test_emoji_are_no_letters():
    model = language.LanguageModel.fit(["alo mira suena", "strk grzt pfhl"], ["soft", "hard"])
    langs, scores = model.predict(["🙂🙃", "🙂 12", "𐐷𐐲", "🙂 alo mira"])
    assert [lang == "und" for lang in langs] == [True, True, False, False]
    assert scores[:2] == [0, 0] and langs[3] == "soft"


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((30, 16)), 8, axis=0) + 0.22 * rng.standard_normal((240, 16))
    x[5] = x[4]
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[1][1], None), (904, [None] * 16, 1)]
    got = vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.arange(240) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    want = {n: (int(near[n].sum()) - 1, int(np.flatnonzero(reach[n])[0])) for n in range(240)}
    assert near.sum() > 300
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want | {n: (0, n) for n in range(900, 905)}


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(n, int(c)) for n, c in enumerate(rng.integers(-(2**63), 2**63 - 1, 300))]
    rows += [(300 + n, rows[0][1]) for n in range(15)]
    df = spark.createDataFrame([*rows, (None, 5), (999, None)], "id bigint, code bigint")
    got = collections.defaultdict(list)
    for r in codes.nearest_codes(df, df.where("id % 100 = 0"), 5).collect():
        got[r.query_id].append((r.distance, r.id))
    for q in (0, 100, 200, 300):
        code = dict(rows)[q]
        assert sorted(got[q]) == sorted((((code ^ c) & 2**64 - 1).bit_count(), n) for n, c in rows if n != q)[:5]


def test_codes_use_every_component(spark):
    x = np.random.default_rng(6).standard_normal((3, 200))
    x[1], x[2, :100] = x[0], x[0, :100]
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "v array<double>")
    a, b, c = (r.c for r in rows.select(codes.sign_code("v").alias("c")).collect())
    assert a == b != c


def test_similar_documents_match_brute_force(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {d: shingles(t) for d, t, *_ in rows if d is not None}
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = overlap.similar_documents(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == label | {None: None}
    assert label[3] == 0 and label[10] == 9


def test_repeated_passages_match_brute_force(docs, rows):
    raw = [(t or "").encode() for _, t, *_ in rows]
    seen = collections.Counter(r[i : i + 200] for r in raw for i in range(len(r) - 199))
    want = collections.Counter()
    for (doc_id, *_), r in zip(rows, raw, strict=True):
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if seen[r[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        want[doc_id, sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.without_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256))
    assert collections.Counter(map(tuple, got.collect())) == want


def test_a_passage_in_many_texts_fills_no_call(spark, monkeypatch):
    """A passage with other text around it each time is found, and no call gets all the slices around it."""
    passage = prose(7, 45)[:230]
    texts = [prose(100 + n, 40) + passage[n % 7 :] + prose(900 + n, 40) for n in range(300)] + [prose(100, 40) + passage + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = repeats.without_repeats(docs).select("doc_id", "n_removed", "n_spans", "text").collect()
    assert all(r.n_removed >= 220 for r in whole)
    plain = repeats._repeated

    def bounded(depth):
        repeated = plain(depth)

        def call(rows):
            assert rows.groupby("gram").size().max() <= 20
            return repeated(rows)

        return call

    monkeypatch.setattr(repeats, "_repeated", bounded)
    monkeypatch.setattr(repeats, "SLICES", 20)
    assert sorted(repeats.without_repeats(docs).select("doc_id", "n_removed", "n_spans", "text").collect()) == sorted(whole)


def test_urls(spark):
    names = ["http://A.example.net/en/1", "http://b.net?x", "https://x.org/fr/", "http://bestcasino.example.org/de/1", None, "plain", "://"]
    names += ["http://news.example.org/es/2"] * 20
    pages = spark.createDataFrame([(n, u, "<p>news of the day</p>") for n, u in enumerate(names)], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[1].host, got[1].path, got[1].rule) == ("b.net", "", None)
    assert got[2].rule == "org/fr/" and got[3].verdict == "block" and got[8].verdict == "allow"
    assert [(got[n].host, got[n].path) for n in (4, 5, 6)] == [("", "")] * 3


def test_rare_words_of_addresses_count(spark):
    """Made-up addresses: 60,000 with two words of their own each, and one that names an unwanted subject."""
    own = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "éèêëàâäùûü")
    many = spark.range(60_000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://news.example.org/"), own, F.lit("/"), own).alias("url"), F.lit("<p>news</p>").alias("html")
    )
    bad = spark.createDataFrame([(-1, "http://warez.example.org/", None)], "page_id bigint, url string, html string")
    got = urls.judge_urls(many.unionByName(bad)).where("page_id < 1").collect()
    score = {r.page_id: r.score for r in got}
    # of 60,001 addresses one is unwanted; "warez", "example" and "org" stand in it once each
    n, words = 60_000, 60_004
    all_bad, all_good = 3 + words, 5 * n + words
    odds = lambda b, g: np.log((b + 1) / all_bad) - np.log((g + 1) / all_good)
    before = np.log(2 / (n + 1))
    assert score[-1] == pytest.approx(before + odds(1, 0) + 2 * odds(1, n))
    assert score[0] == pytest.approx(before + odds(0, n) + 2 * odds(1, n) + 2 * odds(0, 2))


def test_pipeline_stages_keep_the_columns(spark, docs):
    now = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, "")
        assert now.columns == docs.columns
        assert now.count() > 0
    assert all(r.restored for r in corpus_pipeline.STAGES[-1][1](spark, now, "").collect())


def test_texts_that_share_an_id_or_have_none_stay(spark):
    texts = [(1, prose(1, 60)), (1, prose(2, 60)), (None, prose(3, 60)), (None, prose(4, 60)), (2, prose(4, 60)), (1, prose(1, 60))]
    docs = spark.createDataFrame([(n, t, None, "s1", len(t)) for n, t in texts], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t in texts})
    taken = corpus_pipeline.mix_by_source(spark, docs.limit(4), "").groupBy("text").count().collect()
    assert all(1 <= r["count"] <= 2 for r in taken) and 5 <= sum(r["count"] for r in taken) <= 7


def test_documents_without_any_known_language_stay(spark):
    texts = ["one two", "日本語", "12 !", "🙂", "", None]
    docs = spark.createDataFrame([(n, t, None, "s1", len(t or "")) for n, t in enumerate(texts)], DOCS)
    got = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(0, "und"), (1, "und")]


def test_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    assert shards.assign_shards(none).count() == mixing.mix_sources(none).count() == 0
    assert overlap.similar_documents(none).count() == repeats.without_repeats(none).count() == 0
