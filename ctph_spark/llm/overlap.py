"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join follows the token-group matrix: similar documents form groups, the
matrix keeps which tokens occur in which group, and a document is compared
with the members of a group only if the group's tokens could cover enough of
its own.

1. Tokens are ordered from rare to common. Two sets that are similar enough
   share one of their first tokens (a quarter of a set and one more), so only
   those enter the matrix.
2. Every set is compared with one leader, the set it shares most first tokens
   with among the smallest of each token. What links forms the groups. A
   family of thousands of copies costs one comparison for each, not for each
   pair.
3. Where a first token still occurs in several groups, its documents query the
   other groups in bounded slices. The slice's token union bounds the overlap,
   and only qualifying slices are opened. One link is enough to join two
   groups, so the components are exact.

Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.batches import by_text, flat_bytes, may_be_wanted, mixed, summed_table, wanted_marks
from ctph_spark.llm.common import looked_up, stored, table
from ctph_spark.operators.graph import component_labels

WORDS = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Cells in which tokens are counted to tell common from rare ones.
COUNTED = 1 << 20
#: Members of a group slice, and queries that are held against it at once.
SLICE = 500
#: Tokens of a slice's members, or of its queries, that a task holds at once; one longer set is held alone.
SLICE_TOKENS = 1_000_000
#: First tokens that a task sorts at once.
RANGE_TOKENS = 500_000
#: Bytes of text that a task hashes at once; its arrays take some 60 times as much.
TEXT_BYTES = 250_000

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(1)
def _powers(size: int) -> np.ndarray:
    out = np.full(size, 0x9E3779B97F4A7C15, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The hashes of each text's word shingles, in order and with repeats.

    A-Z is lower-cased; a shorter text is one shingle, a text without words
    has none.
    """
    data, starts = flat_bytes(column)
    blank = _BLANK[data]
    first = ~blank
    first[1:] &= blank[:-1]
    inner = starts[:-1][np.diff(starts) > 0]
    first[inner] = ~blank[inner]
    begin = np.flatnonzero(first)
    if not len(begin):
        return [np.zeros(0, np.uint64)] * len(column)
    lengths = np.diff(begin, append=len(data))
    power = _powers(1 << int(lengths.max()).bit_length())
    sums = []
    # a long text is worked on in blocks of whole words
    cuts = np.unique([*np.searchsorted(begin, np.arange(0, len(data), TEXT_BYTES)), len(begin)]).tolist()
    for a, b in pairwise(cuts):
        block = slice(begin[a], begin[b - 1] + lengths[b - 1])
        values = np.where(blank[block], np.uint64(0), _BYTES[data[block]])
        at = begin[a:b] - begin[a]
        values *= power[np.arange(len(values)) - np.repeat(at, lengths[a:b])]
        sums.append(np.add.reduceat(values, at))
    word = mixed(np.concatenate(sums))
    ends = np.searchsorted(begin, starts)
    whole = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for n in range(words):
        whole = whole * np.uint64(0xD1342543DE82EF95) + word[n : n + len(whole)]
    whole = mixed(whole)
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(whole[a : b - words + 1])
        else:
            short = np.array([b - a] * (b > a), np.uint64)
            for n in range(a, b):
                short = mixed(short * np.uint64(0xD1342543DE82EF95) + word[n : n + 1])
            out.append(short)
    return out


def first_tokens(tokens: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The rarest tokens of a set, so many that any set similar enough has one of them among its own."""
    least = -(-percent * len(tokens) // 100)
    order = np.lexsort([tokens, counts[tokens >> np.uint64(64 - COUNTED.bit_length() + 1)]])
    return tokens[order[: len(tokens) - least + 1]]


def set_id(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    return int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _opened(percent: int):
    def opened(batch: pd.DataFrame) -> pd.DataFrame:
        """One link from each query to every other label it links with in its slice; one call takes several slices."""
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, rows in batch.groupby(["slice", "part"], sort=False):
            query, kind, label = rows["query"].to_numpy(), rows["kind"].to_numpy(), rows["label"].to_numpy()
            sets = [np.frombuffer(t, np.uint32) for t in rows["tokens"]]
            members = np.flatnonzero(~query)
            if not len(members):
                continue
            sizes = np.array([len(sets[m]) for m in members])
            union = np.concatenate([sets[m] for m in members])
            order = np.argsort(union, kind="stable")
            union, owner = union[order], np.repeat(np.arange(len(members)), sizes)[order]
            for n in np.flatnonzero(query):
                low, high = np.searchsorted(union, sets[n]), np.searchsorted(union, sets[n], "right")
                times = high - low
                if 100 * np.count_nonzero(times) < percent * len(sets[n]):
                    continue
                at = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
                common = np.bincount(owner[at], minlength=len(members))
                linked = (100 * common >= percent * (len(sets[n]) + sizes - common)) & (label[members] != label[n])
                found = members[linked]
                found = found[np.unique(label[found], return_index=True)[1]]
                a.append(np.full(len(found), kind[n]))
                b.append(kind[found])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return opened


def _slices() -> Column:
    """The number of slices for a group of sets: neither many sets nor long ones may fill a task."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / SLICE, F.sum("size") / SLICE_TOKENS)).cast("int")


def _open_slices(asked: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between queries and members with other labels. Both have (kind, size, label, slice)."""
    parts = asked.groupBy("slice").agg(_slices().alias("parts"))
    part = F.pmod(F.xxhash64("kind"), "parts").cast("int").alias("part")
    columns = ["kind", "size", "label", "slice"]
    queries = asked.join(parts, "slice").select(*columns, part, F.lit(True).alias("query"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    held = members.join(parts, "slice").select(*columns, every, F.lit(False).alias("query"))
    rows = stored(queries.unionByName(held), "slices")
    # slices are small and many: several go to one call
    work = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("tokens")).first()
    calls = max(1, work.rows // (2 * SLICE), work.tokens // SLICE_TOKENS)
    call = F.pmod(F.xxhash64("slice", "part"), F.lit(calls))
    return rows.drop("size").join(sets, "kind").withColumn("call", call).groupBy("call").applyInPandas(_opened(percent), "a bigint, b bigint")


#: A first token of a set, and how many tokens of the set are left from there.
_ENTRY = np.dtype([("token", "<i8"), ("kind", "<i8"), ("size", "<i4"), ("rest", "<i4")])


def _to_blob(entries: np.ndarray) -> bytes:
    """Entries with equal bytes side by side, which compress well: sorted tokens and sizes have much in common."""
    return entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes()


def _from_blob(blob: pa.Scalar) -> np.ndarray:
    columns = np.frombuffer(blob.as_buffer(), np.uint8).reshape(_ENTRY.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(_ENTRY)[:, 0]


def _of_several_sets(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct entries by token, and which of them have a token that several sets have."""
    entries = entries[np.lexsort([entries["kind"], entries["token"]])]
    same = entries["token"][1:] == entries["token"][:-1]
    new = np.append(True, ~same | (entries["kind"][1:] != entries["kind"][:-1]))
    entries = entries[new]
    same = np.concatenate([[False], entries["token"][1:] == entries["token"][:-1], [False]])
    return entries, same[1:] | same[:-1]


def shared_tokens(sets: DataFrame) -> DataFrame:
    """(token, kind, size, rest): the first tokens that several different sets have.

    ``sets`` has (kind, n_shingles, first). Tasks pack their tokens by range
    of value, 24 bytes each. Of a token that several sets of one task have,
    two go to its range, to tell the other tasks; the rest are known to be
    shared and need not meet there. So a range stays small, however common
    one token is.
    """
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("n")).first().n
    bits = max(6, (total // (4 * RANGE_TOKENS)).bit_length())

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        entries, shared = _of_several_sets(np.concatenate(held))
        later = np.append(False, entries["token"][1:] == entries["token"][:-1])
        third = later & np.append(False, later[:-1])
        parts = (entries["token"] >> (64 - bits)).astype(np.int32) + (1 << bits - 1)
        told = entries[~third]
        cuts = np.searchsorted(parts[~third], np.arange((1 << bits) + 1))
        used = np.flatnonzero(np.diff(cuts))
        blobs = [_to_blob(told[cuts[n] : cuts[n + 1]]) for n in used]
        known = entries[shared & third]
        if len(known):
            used, blobs = np.append(used, -1 - int(known["kind"][0] & 0xFFFF)), [*blobs, _to_blob(known)]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blobs, pa.binary())], names=["part", "blob"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            first = batch["first"]
            lengths = np.diff(first.offsets.to_numpy())
            sizes = batch["n_shingles"].to_numpy()
            entries = np.empty(lengths.sum(), _ENTRY)
            entries["token"] = first.flatten().to_numpy()
            entries["kind"] = np.repeat(batch["kind"].to_numpy(), lengths)
            entries["size"] = np.repeat(sizes, lengths)
            entries["rest"] = entries["size"] - (np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths))
            held.append(entries)
            count += len(entries)
            if count > RANGE_TOKENS:
                yield packed(held)
                held, count = [], 0
        if count:
            yield packed(held)

    def rows(entries: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(entries[n].astype(np.int64)) for n in _ENTRY.names], names=list(_ENTRY.names))

    def meet(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in group:
            for part, blob in zip(batch["part"].to_pylist(), batch["blob"], strict=True):
                entries = _from_blob(blob)
                if part < 0:
                    yield rows(entries)
                else:
                    held.append(entries)
        if held:
            entries, shared = _of_several_sets(np.concatenate(held))
            yield rows(entries[shared])

    met = sets.select("kind", "n_shingles", "first").mapInArrow(pack, "part int, blob binary").groupBy("part")
    return met.applyInArrow(meet, "token bigint, kind bigint, size bigint, rest bigint").distinct()


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(kind, tokens) of the documents in ``wanted`` (kind, doc_id), computed where their texts are read.

    Sets travel as 32-bit hashes. Two sets of 500 gain a common token by
    chance once in 17,000 pairs, which can matter only at the very threshold.
    """
    marks = docs.sparkSession.sparkContext.broadcast(wanted_marks(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = (batch.filter(pa.array(may_be_wanted(marks.value, batch["doc_id"]))) for batch in batches)
        for batch in by_text(needed, "text", TEXT_BYTES):
            sets = [np.unique(s) for s in shingle_hashes(batch["text"], words)]
            short = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(set_id, sets), pa.int64()), pa.array(short, pa.binary())],
                names=["doc_id", "kind", "tokens"],
            )

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = texts.mapInArrow(read, "doc_id bigint, kind bigint, tokens binary")
    return stored(found.join(wanted, ["doc_id", "kind"]).dropDuplicates(["doc_id", "kind"]).drop("doc_id"), "shingle-sets")


def _enough(rest: Column, size: Column, rest_there: Column, size_there: Column, percent: int) -> Column:
    """Whether the tokens from a common one onwards can be enough for the two sets to link.

    Sets are ordered alike, so from their first common token on, the shorter
    rest bounds what they have in common.
    """
    return F.least(rest, rest_there) * (100 + percent) >= percent * (size + size_there)


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id): the near-duplicate group of each document.

    Two documents link when the Jaccard similarity of their sets of distinct
    word shingles is at least ``percent`` / 100; ``component_id`` is the
    smallest id that links reach. Documents without words, and those without
    an id, link with nothing. Each row gets a result row; rows that repeat an
    id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spark = docs.sparkSession

    def tally(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in by_text(iter([batch]), "text", TEXT_BYTES):
            tokens = np.concatenate(shingle_hashes(part["text"], words))
            table += np.bincount(tokens >> np.uint64(64 - COUNTED.bit_length() + 1), minlength=COUNTED).astype(table.dtype)

    counts = spark.sparkContext.broadcast(summed_table(docs.select("text"), tally, COUNTED, "uint32"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "text", TEXT_BYTES):
            sets = [np.unique(s) for s in shingle_hashes(batch["text"], words)]
            kinds = [set_id(s) for s in sets]
            first = [first_tokens(s, counts.value, percent).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(kinds, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "kind", "first"],
            )

    rows = stored(docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, kind bigint, first array<bigint>"), "shingles")
    usable = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    tokens = stored(shared_tokens(usable), "common-tokens")
    here = F.struct("kind", "size", "rest")
    leaders_of = tokens.groupBy("token").agg(F.min(here).alias("leader"), F.max(here).alias("last"), F.count(F.lit(1)).alias("n"))
    # two sets alone with a token need it only if it can be the first that they have in common
    alone = _enough(F.col("leader.rest"), F.col("leader.size"), F.col("last.rest"), F.col("last.size"), percent)
    matrix = stored(tokens.join(leaders_of.where((F.col("n") > 2) | alone).select("token", "leader"), "token"), "token-groups")
    kinds = usable.groupBy("kind").agg(F.min("doc_id").alias("doc_id"))
    sets = _sets_of(docs, stored(kinds.join(matrix.select("kind").distinct(), "kind"), "shingle-kinds"), words)

    bound = _enough(F.col("rest"), F.col("size"), F.col("leader.rest"), F.col("leader.size"), percent)
    near = matrix.where((F.col("kind") != F.col("leader.kind")) & bound)
    leader = F.struct("leader.kind", "leader.size").alias("leader")
    near = near.groupBy("kind", "size", leader).agg(F.count(F.lit(1)).alias("n"))
    asked = near.groupBy("kind", "size").agg(F.max(F.struct("n", "leader")).alias("best")).select("kind", "size", "best.leader")
    asked = stored(asked.select("kind", "size", F.col("leader.kind").alias("slice"), F.col("leader.size").alias("slice_size")), "leaders")
    leaders = asked.select(F.col("slice").alias("kind"), F.col("slice_size").alias("size"), F.col("slice").alias("label"), "slice").distinct()
    links = stored(_open_slices(asked.withColumn("label", F.col("kind")), leaders, sets, percent), "shingle-links")

    groups = component_labels(links).withColumnRenamed("nid", "kind")
    columns = ["token", "kind", "size", "rest"]
    placed = matrix.select(*columns).join(groups, "kind", "left").select(*columns, F.coalesce("label", "kind").alias("label"))
    placed = stored(placed, "token-labels")
    mixed_tokens = placed.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = placed.join(mixed_tokens.select("token"), "token")
    # documents with one leader are alike, so a query finds its candidates in few slices
    members = members.join(asked.select("kind", F.col("slice").alias("family")), "kind", "left").withColumn("family", F.coalesce("family", "kind"))
    families = stored(members.select("family", "kind", "size").distinct(), "families")
    # one family may hold a large share of all sets
    sized = looked_up(families, families.groupBy("family").agg(_slices().alias("slices")), ["family"])
    sliced = sized.select("kind", F.xxhash64("family", F.pmod(F.xxhash64("kind"), "slices")).alias("slice"))
    members = stored(members.join(sliced, "kind").select(*columns, "label", "slice"), "token-slices")
    slices = members.groupBy("token", F.col("slice").alias("into")).agg(
        F.min("label").alias("of"), F.max("rest").alias("most_rest"), F.min("size").alias("least_size")
    )
    bound = _enough(F.col("rest"), F.col("size"), F.col("most_rest"), F.col("least_size"), percent)
    crossing = members.join(slices, "token").where((F.col("label") > F.col("of")) & bound)
    crossing = crossing.select("kind", "size", "label", F.col("into").alias("slice")).distinct()
    more = _open_slices(crossing, members.select("kind", "size", "label", "slice").distinct(), sets, percent)

    labels = component_labels(stored(links.unionByName(more), "shingle-edges")).withColumnRenamed("nid", "kind")
    of = usable.select("doc_id", "kind").join(labels, "kind", "left").select("doc_id", "kind", F.coalesce("label", "kind").alias("label"))
    least = of.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    reached = of.select("doc_id", "label").join(least, "label").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles").join(reached, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_documents(table(spark, sf_dir, "documents"))
