"""Which tokens of two tokenizers cover the same text.

Both tokenizers encode each whole text. Where a token of each starts at the
same byte with a space, the text can be cut: tokens before the cut never cover
what lies behind it. The cuts leave windows, mostly one word each, and a window
is known by the ids it holds. Each distinct window is worked out once and
remembered, so the rest of a text costs a look-up for each word.

Inside a window, bytes at which tokens of both end divide the tokens into
groups, and tokens that share a byte are linked. How many documents hold an id
pair linked is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ctph_spark.llm.batches import by_text
from ctph_spark.llm.common import stored, table
from ctph_spark.llm.tokens import CachedEncoder
from ctph_spark.session import work_dir

SPACE = "▁"
#: Words and windows that a Python worker remembers between batches, and the length up to which it does.
ROOM = 200_000
LONG = 200
#: Id pairs whose counts every task gets; the counts of all others are joined.
COMMON = 1 << 19
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs binary, times binary"


def _forget(known: dict, new: list, length) -> None:
    """Drop what was learned last if it is long or there is no room for it."""
    full = len(known) > ROOM
    for key in new:
        if full or length(key) > LONG:
            del known[key]


class PieceEncoder:
    """Encodes texts with a SentencePiece model, each distinct run up to the next space once.

    Where pieces have their spaces at the front only, no piece reaches across
    such a run's end, so the ids of a text are those of its runs in a row. Other
    models encode whole texts.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [
            bytes([int(n[3:5], 16)]) if self.model.is_byte(i)
            else b"" if self.model.is_control(i) or self.model.is_unknown(i)
            else n.replace(SPACE, " ").encode()
            for i, n in enumerate(names)
        ]
        across = any(SPACE in n.lstrip(SPACE) for n in names)
        self.run = re.compile("(?s).+" if across else " +[^ ]*")
        self.dtype = np.dtype("<u2" if len(names) < 1 << 16 else "<u4")
        self.known: dict[str, bytes | None] = {}

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs; the model puts a space before each itself. One that changes on the way is kept as None."""
        for run, ids in zip(runs, self.model.encode([r[1:] for r in runs], num_threads=1), strict=True):
            ids = ids if run != " " else [self.model.piece_to_id(SPACE)]
            same = b"".join(map(self.bytes_of.__getitem__, ids)) == run.encode()
            self.known[run] = np.array(ids, self.dtype).tobytes() if same else None

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text, which starts with a space; None where their bytes are not those of the text."""
        runs = [self.run.findall(text) for text in texts]
        new = list({r for found in runs for r in found if r not in self.known})
        self._learn(new)
        ids = [[self.known[r] for r in found] for found in runs]
        _forget(self.known, new, len)
        return [None if None in found else b"".join(found) for found in ids]


def _bytes_of_symbols() -> dict[str, int]:
    """The character that byte-level tokenizers write for each byte, back to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, pieces: str):
        self.a, self.b = CachedEncoder(tokenizer, ROOM, special=False), PieceEncoder(pieces)
        back = _bytes_of_symbols()
        raw_a = [b""] * len(self.a.bytes_of)
        for token, n in self.a.tokenizer.get_vocab().items():
            raw_a[n] = bytes(back[c] for c in token) if all(c in back for c in token) else b""
        self.raw, self.dtypes = (raw_a, self.b.bytes_of), (self.a.dtype, self.b.dtype)
        self.length = [np.array([len(r) for r in raw]) for raw in self.raw]
        self.spaced = [np.array([r[:1] == b" " for r in raw]) for raw in self.raw]
        self.pair = np.dtype("<u4" if len(raw_a) * len(self.b.bytes_of) < 1 << 32 else "<u8")
        # how an id is written inside a group's side, and at that side's end
        self.written = [f"{i}{mark}" for raw, ends in zip(self.raw, "|;", strict=True) for mark in ("," + ends) for i in range(len(raw))]
        self.known: dict[tuple[bytes, bytes], tuple[str, bytes] | bool] = {}

    def _work_out(self, windows: list[tuple[bytes, bytes]]) -> list[tuple[str, bytes] | bool]:
        """The groups and linked id pairs of the tokens of each window; False if its two sides' bytes differ."""
        ids = [np.frombuffer(b"".join(side), t).astype(np.int64) for side, t in zip(zip(*windows, strict=True), self.dtypes, strict=True)]
        joined = [b"".join(map(raw.__getitem__, side.tolist())) for raw, side in zip(self.raw, ids, strict=True)]
        if joined[0] != joined[1]:
            if len(windows) == 1:
                return [False]
            half = len(windows) // 2
            return self._work_out(windows[:half]) + self._work_out(windows[half:])
        ends = [np.cumsum(length[side]) for length, side in zip(self.length, ids, strict=True)]
        # between two neighbouring token ends, whichever side they are on, lies exactly one link
        stops = np.union1d(*ends)
        a, b = (side[np.searchsorted(end, stops)] for side, end in zip(ids, ends, strict=True))
        links = (a * len(self.raw[1]) + b).astype(self.pair).tobytes()
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, end) for end in ends]
        last = [np.isin(end, shared, assume_unique=True) for end in ends]
        size_a, size_b = map(len, self.raw)
        names = np.append(ids[0] + size_a * last[0], 2 * size_a + ids[1] + size_b * last[1])
        order = np.argsort(np.append(2 * groups[0], 2 * groups[1] + 1), kind="stable")
        words = list(map(self.written.__getitem__, names[order].tolist()))
        # where each window ends, in tokens and in links
        tokens = np.cumsum([len(x) // self.dtypes[0].itemsize + len(y) // self.dtypes[1].itemsize for x, y in windows])
        of_a = np.cumsum([len(x) // self.dtypes[0].itemsize for x, _ in windows])
        at = ((np.searchsorted(stops, ends[0][of_a - 1]) + 1) * self.pair.itemsize).tolist()
        tokens = tokens.tolist()
        return [
            ("".join(words[i:j]), links[k:m])
            for i, j, k, m in zip([0, *tokens], tokens, [0, *at], at, strict=False)
        ]

    def _windows(self, sides: list[list[bytes]]) -> tuple[list[tuple[bytes, bytes]], list[int]]:
        """The windows of texts that both sides encode with equal lengths, and where each text's windows start."""
        raws, starts, marked = [b"".join(side) for side in sides], [], []
        for raw, dtype, length, spaced in zip(raws, self.dtypes, self.length, self.spaced, strict=True):
            ids = np.frombuffer(raw, dtype)
            size = length[ids]
            starts.append(np.cumsum(size) - size)
            marked.append(starts[-1][spaced[ids]])
            total = int(size.sum())
        cut = np.zeros(total, bool)
        cut[marked[0]] = True
        shared = marked[1][cut[marked[1]]]
        cut[:] = False
        cut[shared] = True
        at = [
            (np.append(np.flatnonzero(cut[start]), len(start)) * dtype.itemsize).tolist()
            for start, dtype in zip(starts, self.dtypes, strict=True)
        ]
        (i, j), (raw_a, raw_b) = at, raws
        first = np.cumsum([0, *map(len, sides[0])])
        return [(raw_a[p:q], raw_b[r:s]) for p, q, r, s in zip(i, i[1:], j, j[1:], strict=False)], np.searchsorted(i, first).tolist()

    def align(self, texts: list[str | None]) -> list[tuple]:
        """(tokens of A, tokens of B, groups, distinct linked id pairs, how often each is linked) of each text."""
        spaced = [" " + text if text else "" for text in texts]
        out: list[tuple] = [(0, 0, "", b"", b"")] * len(texts)
        both, places = [], []
        for place, ids in enumerate(zip(self.a.encode(spaced), self.b.encode(spaced), strict=True)):
            if ids[0] and ids[1]:
                a, b = (int(length[np.frombuffer(side, t)].sum()) for length, side, t in zip(self.length, ids, self.dtypes, strict=True))
                if a == b:
                    both.append(ids)
                    places.append(place)
        if not both:
            return out
        windows, first = self._windows(list(zip(*both, strict=True)))
        found = list(map(self.known.get, windows))
        missing = list({key for key, known in zip(windows, found, strict=True) if known is None})
        if missing:
            self.known.update(zip(missing, self._work_out(missing), strict=True))
            found = list(map(self.known.__getitem__, windows))
        for place, ids, start, end in zip(places, both, first, first[1:], strict=False):
            held = found[start:end]
            if False not in held:
                pairs, times = np.unique(np.frombuffer(b"".join([p for _, p in held]), self.pair), return_counts=True)
                n_a, n_b = (len(side) // t.itemsize for side, t in zip(ids, self.dtypes, strict=True))
                groups = "".join([g for g, _ in held])[:-1]
                out[place] = (n_a, n_b, groups, pairs.tobytes(), times.astype("<u4").tobytes())
        _forget(self.known, missing, lambda key: len(key[0]))
        return out


@cache
def aligner(tokenizer: str, pieces: str) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(tokenizer, pieces)


def align_texts(docs: DataFrame, tokenizer: str, pieces: str, hashed: bool = False) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, pairs, times) for every row of ``docs``.

    ``tokenizer`` (A) is a byte-level BPE file and ``pieces`` (B) a
    SentencePiece model; both encode a space and the whole text, and strings of
    special tokens are plain text. ``groups`` reads ``a1,a2|b1;a3|b2,b3``, or is the SHA-256 of that
    if ``hashed``, which saves moving several times the text.
    ``pairs`` packs each distinct linked pair as ``a * size of B + b`` and
    ``times`` how often it is linked. Null and empty texts, and texts that one
    of the two does not give back byte by byte, have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokenizer, pieces)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
        for batch in by_text(batches, "text", 1_000_000):
            n_a, n_b, groups, *links = zip(*both.align(batch["text"].to_pylist()), strict=True)
            n_groups = [g.count(";") + 1 if g else 0 for g in groups]
            if hashed:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            columns = [n_a, n_b, n_groups, groups, *links]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def _flat(batch: pa.RecordBatch, column: str, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed integers in a row, and where each row's end."""
    blobs = batch[column].to_pylist()
    return np.frombuffer(b"".join(blobs), dtype), np.cumsum([0, *map(len, blobs)]) // dtype.itemsize


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_pairs(aligned: DataFrame, size_b: int, dtype: np.dtype) -> DataFrame:
    """(pair, n, best): how many rows of ``aligned`` hold each pair, and whether no pair of the same A id has more."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found, n = np.unique(_flat(batch, "pairs", dtype)[0].astype(np.int64), return_counts=True)
            keys, counts = _added(np.append(keys, found), np.append(counts, n))
            if len(keys) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])
                keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(tally, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("a", F.floor(F.col("pair") / size_b)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # a row for each id of A at most
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_corpus_counts(aligned: DataFrame, counts: DataFrame, dtype: np.dtype) -> DataFrame:
    """(row, count_sum, n_best): over each row's links, the sum of their pairs' counts and how many are an A id's best.

    Every task gets the counts of the most frequent pairs, ``COMMON`` at most;
    what is left of each row is joined with the counts.
    """
    spark = aligned.sparkSession
    size = F.floor(F.log2("n")).alias("size")
    least, held = 64, 0
    for row in sorted(counts.groupBy(size).count().collect(), key=lambda r: -r["size"]):  # 64 rows at most
        held += row["count"]
        if held > COMMON:
            break
        least = row["size"]
    common = counts.where(size >= least).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    def places(batch: pa.RecordBatch) -> tuple:
        (pairs, ends), (times, _) = _flat(batch, "pairs", dtype), _flat(batch, "times", np.dtype("<u4"))
        keys = known.value[0]
        at = np.searchsorted(keys, pairs).clip(max=max(len(keys) - 1, 0))
        hit = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
        return pairs, times.astype(np.int64), ends, at, hit

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, ends, at, hit = places(batch)
            sums = []
            for values in known.value[1:]:
                found = np.where(hit, values[at] * times, 0) if len(values) else np.zeros(len(pairs), np.int64)
                sums.append(pa.array(np.diff(np.append(0, np.cumsum(found))[ends]), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["row"], *sums], names=["row", "count_sum", "n_best"])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, ends, _, hit = places(batch)
            rows = np.repeat(batch["row"].to_numpy(), np.diff(ends))[~hit]
            columns = [pa.array(rows), pa.array(pairs[~hit].astype(np.int64)), pa.array(times[~hit])]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "pair", "times"])

    packed = aligned.select("row", "pairs", "times")
    rare = packed.mapInArrow(rest, "row bigint, pair bigint, times bigint").join(counts.where(size < least), "pair")
    rare = rare.select("row", (F.col("n") * F.col("times")).alias("count_sum"), (F.col("best").cast("bigint") * F.col("times")).alias("n_best"))
    every = packed.mapInArrow(add, "row bigint, count_sum bigint, n_best bigint").unionByName(rare)
    return every.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def align_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """For every document, how its tokens in two tokenizers line up, and how common its linked id pairs are.

    One row per row of ``documents``. The files default to ``byte_bpe_50k.json``
    and ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``. Documents
    without tokens have zeros and an empty hash. An empty table gives no rows.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizer = tokenizer or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    return alignment_digests(table(spark, sf_dir, "documents"), tokenizer, pieces)


def alignment_digests(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Counts of tokens, groups and links of each row of ``docs``, a hash of its groups, and corpus-wide pair counts."""
    spark, both = docs.sparkSession, aligner(tokenizer, pieces)
    path = work_dir(spark, "aligned")
    aligned = align_texts(docs, tokenizer, pieces, hashed=True).withColumn("row", F.monotonically_increasing_id())
    aligned.write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(aligned.schema).parquet(path)
    counts = stored(count_pairs(aligned, len(both.b.bytes_of), both.pair), "best-pairs")
    return aligned.join(with_corpus_counts(aligned, counts, both.pair), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        "n_best", "count_sum", F.col("groups").alias("groups_sha256"),
    )
