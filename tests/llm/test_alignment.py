"""Token alignment against a plain statement of its rules, on made-up texts."""

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ctph_spark.llm import alignment

TEXTS = [
    "The cat sat, twice.", "The cat sat, twice.", "the  cat \n\n sat ", "naïve café — 日本語 🙂", "<|endoftext|> and <s> are text",
    "a▁b is not kept", "", None, " ", "x　y ﬁne\ttab", "un" * 700, "one two three " * 9000, "é" * 40 + " don't", "\n", "1234567 8.9.10",
]


def plain(texts, tokenizer, pieces):
    """Token ends of both sides compared pair by pair, and pairs counted over all texts."""
    a, b = Tokenizer.from_file(tokenizer), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    back = alignment._bytes_of_symbols()

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    def ends(parts):
        at = [0]
        for part in parts:
            at.append(at[-1] + len(part))
        return at

    out, held, best = [], collections.Counter(), collections.Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        raw_a = [bytes(back[c] for c in a.id_to_token(i)) for i in ids_a]
        raw_b = [piece(i) for i in ids_b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            out.append(None)
            continue
        ea, eb = ends(raw_a), ends(raw_b)
        cuts = sorted(set(ea) & set(eb))
        ia, ib = {e: n for n, e in enumerate(ea)}, {e: n for n, e in enumerate(eb)}
        groups = [(ids_a[ia[s] : ia[e]], ids_b[ib[s] : ib[e]]) for s, e in zip(cuts, cuts[1:], strict=False)]
        links, j = [], 0
        for i, one in enumerate(ids_a):
            while eb[j + 1] <= ea[i]:
                j += 1
            k = j
            while k < len(ids_b) and eb[k] < ea[i + 1]:
                links.append((one, ids_b[k]))
                k += 1
        held.update(set(links))
        out.append((ids_a, ids_b, groups, links))
    for (one, _), n in held.items():
        best[one] = max(best[one], n)
    rows = []
    for found in out:
        if found is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        ids_a, ids_b, groups, links = found
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        top = sum(held[link] == best[link[0]] for link in links)
        rows.append((len(ids_a), len(ids_b), len(groups), len(links), top, sum(held[link] for link in links), hashlib.sha256(text.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("common", [1 << 19, 8])
def test_alignment_follows_its_rules(spark, monkeypatch, common):
    """Also when most pairs are joined instead of sent to every task."""
    monkeypatch.setattr(alignment, "COMMON", common)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(n, t, n, "x") for n, t in enumerate(TEXTS)], "doc_id bigint, text string, row int, pair string")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in alignment.alignment_digests(docs, *files).collect()}
    assert got == dict(enumerate(plain(TEXTS, *files)))
    assert got[0][0] > 0 and got[4][0] > 0 and got[5] == got[6] == got[7] == (0, 0, 0, 0, 0, 0, "")


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "one")], "doc_id bigint, text string")
    got = alignment.alignment_digests(docs, *files).collect()
    assert [r.count_sum for r in got] == [3, 3, 3]
    assert alignment.alignment_digests(docs.limit(0), *files).count() == 0
