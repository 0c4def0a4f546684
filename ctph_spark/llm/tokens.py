"""Token ids of documents in shards that can be read by document key.

A shard is one row of a Parquet table, so it can lie in any store that Spark
reaches. It holds the raw ids of consecutive documents, and an index over
their keys: a minimal perfect hash function gives every key its own slot in
0..n-1, and the slot holds a fingerprint of the key and where its documents
start. A lookup costs a few hash values whatever the size of the shard, and
the fingerprint turns keys away that the shard doesn't hold.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ctph_spark.llm.batches import by_text
from ctph_spark.llm.common import table
from ctph_spark.session import work_dir

#: White space as the tokenizer's own splitting rule sees it.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = r"a-zA-Z\xc0-\xd6\xd8-\xf6\xf8-\u02af"
#: A word before white space or plain punctuation, another run without white space, or white space;
#: a space goes with what follows it.
SPLIT = re.compile(
    rf" ?[{LETTERS}]++(?=[{SPACE}.,;:!?)]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
END_ID = 0
#: A shard is closed once it holds this many ids.
SHARD_IDS = 1 << 20
#: The key that documents without one are stored under.
NO_KEY = -(1 << 63)
SHARD_SCHEMA = (
    "part int, shard int, start bigint, first_key bigint, last_key bigint, n_ids bigint, width int, ids binary, "
    "starts binary, keys binary, levels array<int>, bits binary, fingerprints binary, places binary"
)


class CachedEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece between spaces once.

    The tokenizer never merges across the ends of the pieces that ``SPLIT``
    finds, so the ids of a text are those of its pieces in a row. At most
    ``room`` pieces are remembered between texts. Strings of special tokens get
    those tokens' ids, or are plain text if ``special`` is false.
    """

    def __init__(self, path: str, room: int = 600_000, special: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, n in vocabulary.items():
            self.bytes_of[n] = len(token)  # a token is written with one character for each byte
        self.room, self.known = room, {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; those that begin with a space can stand in one text and are cut apart afterwards."""
        joined = [p for p in pieces if p[0] == " " and len(p) > 1 and not p[1].isspace()]
        groups = [joined[i : i + 1000] for i in range(0, len(joined), 1000)]
        groups += [[p] for p in set(pieces).difference(joined)]
        found = self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, self.dtype)
            ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(p.encode()) for p in group])) + 1
            raw, start = ids.tobytes(), 0
            for piece, end in zip(group, (ends * ids.itemsize).tolist(), strict=True):
                self.known[piece] = raw[start:end]
                start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers; a null text has none."""
        whole = {n for n, text in enumerate(texts) if text and any(s in text for s in self.special)}
        pieces = [[] if n in whole else SPLIT.findall(text or "") for n, text in enumerate(texts)]
        new = list({p for found in pieces for p in found if p not in self.known})
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, found)) for found in pieces]
        for n in whole:
            out[n] = np.array(self.tokenizer.encode(texts[n], add_special_tokens=False).ids, self.dtype).tobytes()
        if len(self.known) > self.room:
            for piece in new:
                del self.known[piece]
        return out


@cache
def encoder(path: str) -> CachedEncoder:
    """One encoder for all tasks that a Python worker runs, so they share what it remembers."""
    return CachedEncoder(path)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys evenly; each seed gives another order."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Distinct keys to distinct slots 0..n-1.

    A key's slot is the rank of its bit. On each level the keys that no other
    key meets set their bit, and the rest go on to the next, smaller level.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.rank = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(keys):
            size = 2 * len(keys)
            at = (_mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            keys = keys[~alone[at]]
        return cls(levels, np.concatenate(bits) if bits else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where it ends on no level; a foreign key may get any slot."""
        found, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            at = base + (_mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self.bits[at]
            found[left[here]] = self.rank[at[here]]
            left, base = left[~here], base + size
        return found


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return _mix(keys, -1).astype("<u4")


def pack_shard(keys: list[int], payloads: list[bytes], width: int) -> dict:
    """The columns of a shard for documents in ascending order of their keys; equal keys share an entry."""
    keys = np.array(keys, "<i8")
    distinct, first = np.unique(keys, return_index=True)
    index = PerfectHash.of(distinct)
    slots = index.slots(distinct)
    fingerprints, places = np.empty(len(distinct), "<u4"), np.empty((len(distinct), 2), "<u4")
    fingerprints[slots] = _fingerprint(distinct)
    places[slots] = np.column_stack([first, np.append(first[1:], len(keys))])
    starts = np.cumsum([0, *map(len, payloads)], dtype="<i8") // width
    return {
        "first_key": int(keys[0]), "last_key": int(keys[-1]), "n_ids": int(starts[-1]), "width": width,
        "ids": b"".join(payloads), "starts": starts.tobytes(), "keys": keys.tobytes(), "levels": index.levels,
        "bits": np.packbits(index.bits).tobytes(), "fingerprints": fingerprints.tobytes(), "places": places.tobytes(),
    }


class Shard:
    """A shard read back from its row."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.starts, self.keys = np.frombuffer(row["starts"], "<i8"), np.frombuffer(row["keys"], "<i8")
        size = sum(row["levels"])
        self.index = PerfectHash(row["levels"], np.unpackbits(np.frombuffer(row["bits"], np.uint8))[:size].astype(bool))
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.places = np.frombuffer(row["places"], "<u4").reshape(-1, 2)

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """(key, document's place in the shard) for the documents of each key that the shard holds."""
        slots = self.index.slots(keys)
        held = slots >= 0
        held[held] = self.fingerprints[slots[held]] == _fingerprint(keys[held])
        for key, slot in zip(keys[held].tolist(), slots[held].tolist(), strict=True):
            for place in range(*self.places[slot].tolist()):
                yield key, place

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place] : self.starts[place + 1]]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text and write the ids, in ascending order of ``doc_id``, to a new table at ``path``.

    Each document ends with id 0. A null text is empty. Documents without an
    id come first. An empty table gives a table without shards.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        end = np.array([END_ID], coder.dtype).tobytes()
        width, part = coder.dtype.itemsize, TaskContext.get().partitionId()
        keys, payloads, held, shard, start = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            packed = {"part": part, "shard": shard, "start": start} | pack_shard(keys, payloads, width)
            return pa.RecordBatch.from_pylist([packed], schema=arrow)

        for batch in by_text(batches, "text", 3_000_000):
            for key, ids in zip(batch["doc_id"].to_pylist(), coder.encode(batch["text"].to_pylist()), strict=True):
                keys.append(NO_KEY if key is None else key)
                payloads.append(ids + end)
                held += len(payloads[-1])
                if held >= shard_ids * width:
                    yield row()
                    keys, payloads, shard, start, held = [], [], shard + 1, start + held // width, 0
        if keys:
            yield row()

    big = {"start", "first_key", "last_key", "n_ids"}
    binary = {"ids", "starts", "keys", "bits", "fingerprints", "places"}
    names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
    kind = lambda n: pa.int64() if n in big else pa.binary() if n in binary else pa.list_(pa.int32()) if n == "levels" else pa.int32()
    arrow = pa.schema([(n, kind(n)) for n in names])
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.parquet(path)


def fetch_ids(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of the documents with the given keys; only shards whose key range can hold one are read."""
    wanted = np.unique(np.array(keys, "<i8"))
    near = F.exists(F.lit(wanted.tolist()), lambda k: k.between(F.col("first_key"), F.col("last_key")))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                found = [{"doc_id": k, "ids": shard.document(p).tolist()} for k, p in shard.find(wanted)]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    return spark.read.schema(SHARD_SCHEMA).parquet(path).where(near).mapInArrow(look, "doc_id bigint, ids array<bigint>")


def shard_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, each found through its shard's index.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` covers
    its ids as little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = {r.part: r.n for r in shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(totals):
        before[part], total = total, total + totals[part]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, out = Shard(row), []
                for key, place in shard.find(np.unique(shard.keys)):
                    ids = shard.document(place)
                    start = before[row["part"]] + row["start"] + int(shard.starts[place])
                    out.append((None if key == NO_KEY else key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)

    return shards.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store the token ids of all documents and read back where each lies and what it holds.

    ``tokenizer`` is a tokenizer file; by default the one named
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = work_dir(spark, "token-shards")
    write_token_shards(
        table(spark, sf_dir, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return shard_digests(spark, path)
