"""Personal data against the patterns as they are written, and the tagger on sentences it has not seen. All of it is made up."""

import hashlib
import random
import re

from ctph_spark.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    digits = lambda t: [int(c) for c in t if c in "0123456789"]

    def checks(t):
        ds = digits(t)[::-1]
        doubled = [2 * d - 9 * (d > 4) for d in ds[1::2]]
        return 13 <= len(ds) <= 19 and (sum(ds[::2]) + sum(doubled)) % 10 == 0

    fits = {
        "email": lambda t: True, "card": checks, "phone": lambda t: 9 <= len(digits(t)) <= 15,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
    }
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits[k](m.group())]


def test_plain_spans_are_those_of_the_patterns():
    rng = random.Random(3)
    parts = ["a", "b.", "@", "@x.y", ".", "-", " ", "+", "+1 (", ")", "1", "25", "256", "1.2.3.4", "4000000000000002", "0000", "é", "%", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert personal.plain_spans(text) == plain(text), text


def test_long_texts_are_read_once():
    for text in ("a" * 400_000, "1" * 400_000, "+1(" * 100_000, "1." * 200_000, "a@" * 200_000):
        personal.plain_spans(text)


def test_other_forms_are_found_and_plain_numbers_left():
    tagger = personal.trained(tuple(personal.EXAMPLES))
    hidden = [
        ("Please call 555-0177 tomorrow", "phone", "555-0177"), ("Our phone: (555) 010-9921.", "phone", "(555) 010-9921"),
        ("write sue at example dot net now", "email", "sue at example dot net"), ("é mail bob [at] example.com!", "email", "bob [at] example.com"),
        ("seen at 198[.]51[.]100[.]7 today", "ip", "198[.]51[.]100[.]7"), ("card 4000.0000.0000.0002 ok", "card", "4000.0000.0000.0002"),
    ]
    clean = ["born 3 June 1984 in room 12", "v2.10.3 fixes 14 bugs", "ids 555-0177-B and 12.4.2020", "pages 100-120, 340 and 12", "at 10 or at 11 we dot it"]
    found = personal.find_spans(tagger, [text for text, *_ in hidden] + clean)
    assert [[(k, text[a:b], p) for k, a, b, p in spans] for (text, *_), spans in zip(hidden, found, strict=False)] == [
        [(kind, part, False)] for _, kind, part in hidden
    ]
    assert found[len(hidden) :] == [[]] * len(clean)


def test_tables_keep_their_rows_and_columns(spark):
    rows = [(1, None, "a"), (1, "", "b"), (None, "x@y.zz 1.2.3.4", "c"), (2, "x@y.zz 1.2.3.4", "c"), (2, "x@y.zz 1.2.3.4", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, personal string")
    got = personal.find_personal_data(docs)
    assert got.columns == docs.columns and personal.find_personal_data(docs.limit(0)).count() == 0
    spans = [("email", 0, 6, True), ("ip", 7, 14, True)]
    assert sorted([r.doc_id or 0, [tuple(s) for s in r.personal]] for r in got.collect()) == [[0, spans], [1, []], [1, []], [2, spans], [2, spans]]


def test_digests_of_documents(spark, sf_mid):
    """Every document of the small corpus against the patterns as they are written."""
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()}
    got = personal.personal_data_in_documents(spark, sf_mid).collect()
    assert len(got) == len(texts) and sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in got) > 20
    for r in got:
        spans = plain(texts[r.doc_id])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(r.spans.split(","))
