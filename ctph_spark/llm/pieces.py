"""Varied but lossless SentencePiece segmentation: BPE with seeded merge-dropout.

BPE joins neighbouring symbols of a word, best-ranked pair first. Here every
candidate merge is first put to a keyed hash of the seed, the document and
the place of its two symbols; with probability ``dropout`` it is skipped, and
it stays skipped as long as its symbols stand. So a text gets another
segmentation under another seed, the same one in every rerun, and any of them
decodes to the text.

All words of a batch are worked on at once: each round takes the best
remaining merge of every word from one flat array of symbols.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ctph_spark.llm.batches import by_text
from ctph_spark.llm.common import table

SPACE = "▁"
#: Characters that are segmented together.
TOGETHER = 100_000
NO_MERGE = np.int32(2**31 - 1)
_WORD_END = re.compile(r"[^ ] ")


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PieceCoder:
    """A SentencePiece BPE model's vocabulary, set up for whole batches."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        odd = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(pieces))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.raw = [b"" if o else p.replace(SPACE, " ").encode() for p, o in zip(pieces, odd, strict=True)]
        for b, i in enumerate(self.byte_ids.tolist()):
            self.raw[i] = bytes([b])
        known = {p: i for i, (p, o) in enumerate(zip(pieces, odd, strict=True)) if not o}
        # a merge's rank is the place of its piece when all are sorted by score
        order = sorted(known.values(), key=lambda i: (-model.get_score(i), i))
        self.by_rank = np.array(order, np.int32)
        rank = {i: n for n, i in enumerate(order)}
        self.symbol = np.full(0x110000, -1, np.int32)
        merges = {}
        for piece, i in known.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            for cut in range(1, len(piece)):
                if piece[:cut] in known and piece[cut:] in known:
                    merges[known[piece[:cut]] * len(pieces) + known[piece[cut:]]] = rank[i]
        self.symbol[ord(" ")], self.symbol[ord(SPACE)] = self.symbol[ord(SPACE)], -1
        self.space, self.size = int(self.symbol[ord(" ")]), len(pieces)
        self._index(merges)

    def _index(self, merges: dict[int, int]) -> None:
        """Two hash tables from a pair of symbols to its rank; the second takes what collides in the first."""
        keys, ranks = np.array(list(merges), np.int64), np.array(list(merges.values()), np.int32)
        self.tables = []
        while len(keys):
            slots = self._slot(keys, len(self.tables))
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            held, value = np.full(1 << 20, -1, np.int64), np.full(1 << 20, NO_MERGE, np.int32)
            held[slots[first]], value[slots[first]] = keys[first], ranks[first]
            self.tables.append((held, value))
            keys, ranks = keys[~first], ranks[~first]

    @staticmethod
    def _slot(keys: np.ndarray, n: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[n % 2] + 2 * n)) >> np.uint64(44)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of joining two symbols, or ``NO_MERGE``; negative symbols join with nothing."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -2
        out = np.full(len(keys), NO_MERGE, np.int32)
        for n, (held, value) in enumerate(self.tables):
            slots = self._slot(keys, n)
            hit = held[slots] == keys
            out[hit] = value[slots[hit]]
        return out

    def _segment(self, codes: np.ndarray, document: np.ndarray, place: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of a batch of characters and where each starts; unknown characters give minus their code.

        ``document`` holds a hash for each character's text, ``place`` its
        position there. A text starts where its place is 0.
        """
        symbols = self.symbol[codes]
        is_space = symbols == self.space
        starts = (place == 0) | (symbols < 0)
        starts[1:] |= (is_space[1:] & ~is_space[:-1]) | (symbols[:-1] < 0)
        symbols = np.where(symbols < 0, -codes.astype(np.int64) - 1, symbols).astype(np.int32)
        final = np.zeros(len(codes), np.int32)
        kept = np.zeros(len(codes), bool)
        word, at = np.cumsum(starts), np.arange(len(codes))
        limit = np.uint64(int(dropout * 2**64) if dropout < 1 else 2**64 - 1)

        def rate(left: np.ndarray) -> np.ndarray:
            """Ranks of the merges of the symbols at ``left`` with the next ones."""
            ok = (left + 1 < len(symbols)) & (word[left] == word[np.minimum(left + 1, len(symbols) - 1)])
            out, left = np.full(len(left), NO_MERGE, np.int32), left[ok]
            found = self._ranks(symbols[left], symbols[left + 1])
            if limit:
                # a candidate is known by the starts of its two symbols and of the symbol after them
                after = np.where(left + 2 < len(symbols), at[np.minimum(left + 2, len(symbols) - 1)], len(codes))
                a, b, c = place[at[left]], at[left + 1] - at[left], after - at[left]
                key = document[at[left]] + (a.astype(np.uint64) << np.uint64(24)) + (b.astype(np.uint64) << np.uint64(12)) + c.astype(np.uint64)
                found[_hash(key) < limit] = NO_MERGE
            out[ok] = found
            return out

        ranks = rate(np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, first)
            spread = np.repeat(best, np.diff(first, append=len(symbols)))
            ended = spread == NO_MERGE
            if ended.any():
                final[at[ended]], kept[at[ended]] = symbols[ended], True
                going = ~ended
                symbols, word, at, ranks, spread = symbols[going], word[going], at[going], ranks[going], spread[going]
                if not len(symbols):
                    break
            # equal merges of a word happen together; of overlapping ones, every other from the left
            chosen = np.flatnonzero(ranks == spread)
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(run, append=len(chosen)))) % 2 == 0]
            symbols[chosen] = self.by_rank[ranks[chosen]]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            now = np.cumsum(stay) - 1
            symbols, word, at, ranks = symbols[stay], word[stay], at[stay], ranks[stay]
            touched = now[chosen]
            touched = np.union1d(touched, touched[touched > 0] - 1)
            ranks[touched] = rate(touched)
        return final[kept], np.flatnonzero(kept)

    def encode(self, texts: list[str | None], keys: list[int], dropout: float = 0.0, seed: int = 0) -> list[np.ndarray]:
        """The ids of each text; ``keys`` tell documents apart for the hash."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        waiting: list[tuple[int, int, str]] = []
        for n, text in enumerate(texts):
            # a long text is cut between words, where no merge reaches across
            whole, start = " " + text if text else "", 0
            while start < len(whole):
                cut = _WORD_END.search(whole, start + TOGETHER) if len(whole) - start > TOGETHER else None
                end = cut.start() + 1 if cut else len(whole)
                waiting.append((n, start, whole[start:end]))
                start = end
        self._in_batches(waiting, keys, dropout, seed, out)
        return [np.concatenate(parts) if parts else np.zeros(0, np.int32) for parts in out]

    def _in_batches(self, waiting, keys, dropout, seed, out) -> None:
        group, held = [], 0
        for item in [*waiting, None]:
            if group and (item is None or held + len(item[2]) > TOGETHER):
                lengths = np.array([len(p) for _, _, p in group])
                codes = np.frombuffer("".join(p for _, _, p in group).encode("utf-32-le"), np.uint32)
                ends = np.cumsum(lengths)
                place = np.arange(len(codes)) - np.repeat(ends - lengths - [s for _, s, _ in group], lengths)
                own = _hash(np.array([(keys[n] + seed * 0x9E3779B9) % 2**64 for n, _, _ in group], np.uint64))
                ids, at = self._segment(codes, np.repeat(own, lengths), place, dropout)
                ids, at = self._to_bytes(ids, at)
                for (n, _, _), part in zip(group, np.split(ids, np.searchsorted(at, ends[:-1])), strict=True):
                    out[n].append(part)
                group, held = [], 0
            if item:
                group.append(item)
                held += len(item[2])

    def _to_bytes(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace unknown characters by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, at
        raw = [chr(-i - 1).encode() for i in ids[unknown].tolist()]
        times = np.ones(len(ids), np.int64)
        times[unknown] = [len(r) for r in raw]
        out = np.repeat(ids, times)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.repeat(at, times)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


@cache
def coder(path: str) -> PieceCoder:
    """One coder for all tasks that a Python worker runs."""
    return PieceCoder(path)


def segment_texts(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """(doc_id, pieces, n_pieces, pieces_crc32, restored): each whole text as piece ids.

    ``restored`` says that decoding the ids gave the text back. A null or
    empty text has no pieces. Repeated rows with one id get the same pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "text", 1_000_000):
            texts, keys = batch["text"].to_pylist(), [k or 0 for k in batch["doc_id"].to_pylist()]
            ids = coder(model).encode(texts, keys, dropout, seed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
                    pa.array([coder(model).decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)], pa.bool_()),
                ],
                names=["doc_id", "pieces", "n_pieces", "pieces_crc32", "restored"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, pieces array<int>, n_pieces bigint, pieces_crc32 bigint, restored boolean"
    )


def piece_model() -> str:
    """``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segment_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """A varied segmentation of every document."""
    return segment_texts(table(spark, sf_dir, "documents"), model or piece_model())
