"""Remove passages that occur more than once, by a depth-limited radix sort of suffixes.

A passage of ``depth`` bytes repeats when two suffixes agree through their
first ``depth`` bytes. So suffixes need ordering only that far, by passes over
a few long digits, most significant first. After each pass, suffixes that
stand alone leave. Groups that are still together after the last digit are
exactly the repeated passages.

The first digit of a suffix is the stretch of ``STRETCH`` bytes in its first
``depth`` bytes that has the smallest hash. Equal passages have equal
stretches at equal distances, and neighbouring suffixes mostly share theirs,
so the first pass deals one row for each stretch, not for each byte. The
suffixes of a repeated stretch travel on together, as one slice of text; equal
slices travel once. The second pass orders the suffixes of each group by the
distance to their stretch and by all their ``depth`` bytes.

Digits are compared by 64-bit hashes: two suffixes count as equal when the
hashes of both digits agree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.llm.batches import by_text, by_wanted, flat_bytes, is_marked, mixed, repeated_marks
from ctph_spark.llm.common import looked_up, stored, table

DEPTH = 200
STRETCH = 64
#: Slices whose suffixes are ordered in one call; around a stretch with more of them, suffixes are counted instead.
SLICES = 4000
#: Stands in for a missing document id.
NO_ID = -(1 << 63)

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_HIGH = np.uint64(0xFFFFFFFF00000000)


@cache
def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def stretch_hashes(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """For each size, the hash of the stretch of that many bytes at every place of ``data``.

    Stretches of 1, 2, 4 ... bytes are each made of two shorter ones, and any
    other size of those.
    """
    doubled = [_BYTES[data]]
    while 2 << (len(doubled) - 1) <= max(sizes) and len(doubled[-1]) > 1 << (len(doubled) - 1):
        half = 1 << (len(doubled) - 1)
        last = doubled[-1]
        doubled.append(last[:-half] * _power(half) + last[half:])
    out = []
    for size in sizes:
        count = max(0, len(data) - size + 1)
        total, done = np.zeros(count, np.uint64), 0
        for bit in range(size.bit_length() - 1, -1, -1) if count else ():
            if size >> bit & 1:
                total = total * _power(1 << bit) + doubled[bit][done : done + count]
                done += 1 << bit
        out.append(mixed(total))
    return out


def suffix_runs(data: np.ndarray, starts: np.ndarray, depth: int, stretch: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same first digit: (text, first, last, place and hash of the stretch).

    Only suffixes that have ``depth`` bytes left in their own text count.
    ``starts`` has the start of every text and the end.
    """
    (grams,) = stretch_hashes(data, [stretch])
    width = depth - stretch + 1
    if len(grams) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    # smallest hash in each window, leftmost among equals, by windows of doubled width
    least, size = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = width - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    place = (least & ~_HIGH).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(place)]
    fits = np.arange(len(place)) + depth <= starts[text + 1]
    place[~fits] = -1
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    kept = place[first] >= 0
    first, last = first[kept], last[kept]
    return text[first], first, last, place[first], grams[place[first]]


def _covered(begin: list[int], end: list[int]) -> list[tuple[int, int]]:
    """The union of ranges as separate ranges; those that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(map(int, begin), map(int, end), strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _suffixes(slices: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every suffix of the slices that has ``depth`` bytes: (slice, place in it, hash of these bytes)."""
    lengths = np.array([len(s) for s in slices], np.int64)
    (whole,) = stretch_hashes(np.frombuffer(b"".join(slices), np.uint8), [depth])
    count = lengths - depth + 1
    row = np.repeat(np.arange(len(slices)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return row, inside, whole[np.repeat(np.cumsum(lengths) - lengths, count) + inside]


def _repeated(depth: int):
    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """Which bytes of each slice lie in a repeated passage. ``times`` says how often the slice itself occurs."""
        row, inside, digit = _suffixes(rows["slice"].tolist(), depth)
        distance = rows["distance"].to_numpy()[row] - inside
        gram = rows["gram"].to_numpy()[row]
        order = np.lexsort([digit, distance, gram])
        same = np.zeros(len(order), bool)
        same[1:] = np.logical_and.reduce([key[order][1:] == key[order][:-1] for key in (digit, distance, gram)])
        group = np.cumsum(~same) - 1
        found = np.zeros(len(order), bool)
        found[order] = np.bincount(group, rows["times"].to_numpy()[row[order]])[group] > 1
        row, hit = row[found], inside[found]
        # a run of repeated suffixes covers the bytes up to the end of its last one
        cut = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(hit, prepend=-1) > depth))
        last = np.append(cut[1:], len(hit))[: len(cut)] - 1
        of = row[cut]
        return pd.DataFrame(
            {"gram": rows["gram"].to_numpy()[of], "slice_id": rows["slice_id"].to_numpy()[of], "a": hit[cut], "b": hit[last] + depth}
        )

    return repeated


def _repeated_in_many(kinds: DataFrame, depth: int) -> DataFrame:
    """As ``_repeated``, for stretches with any number of different slices around them.

    No task sees all slices of a stretch. Marks of a fixed size let through
    the suffixes that may occur twice; these are then counted.
    """

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "slice", 1_000_000):
            row, _, digit = _suffixes(batch["slice"].to_pylist(), depth)
            # a slice that occurs twice repeats all its suffixes
            often = np.minimum(batch["times"].to_numpy(), 2)[row]
            yield pa.RecordBatch.from_arrays([pa.array([np.repeat(digit, often).view(np.int64)], pa.list_(pa.int64()))], names=["digits"])

    marks = kinds.sparkSession.sparkContext.broadcast(repeated_marks(kinds.mapInArrow(digits, "digits array<bigint>")))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "slice", 1_000_000):
            row, inside, digit = _suffixes(batch["slice"].to_pylist(), depth)
            kept = is_marked(marks.value, digit)
            row, inside, digit = row[kept], inside[kept], digit[kept]
            distance = batch["distance"].to_numpy()[row] - inside
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("gram", "slice_id", "times")), *map(pa.array, (inside, distance, digit.view(np.int64)))],
                names=["gram", "slice_id", "times", "inside", "distance", "digit"],
            )

    schema = "gram bigint, slice_id bigint, times bigint, inside bigint, distance bigint, digit bigint"
    found = stored(kinds.mapInArrow(marked, schema), "marked-suffixes")
    key = ["digit", "distance", "gram"]
    twice = stored(found.groupBy(*key).agg(F.sum("times").alias("n")).where("n > 1"), "repeated-suffixes")
    # suffixes of one slice start less than ``depth`` bytes apart, so what they cover has no gaps
    hits = looked_up(found, twice, key).where("n > 1").groupBy("gram", "slice_id")
    return hits.agg(F.min("inside").alias("a"), (F.max("inside") + depth).alias("b"))


def repeated_spans(texts: DataFrame, depth: int = DEPTH, stretch: int = STRETCH) -> DataFrame:
    """(doc_id, crc, a, b): byte ranges of each text that lie in passages occurring more than once.

    ``texts`` has (doc_id, crc, text) without null ids. Ranges may overlap.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "text", 1_000_000):
            text, _, _, _, gram = suffix_runs(*flat_bytes(batch["text"]), depth, stretch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), batch["crc"].take(pa.array(text)), pa.array(gram.view(np.int64))],
                names=["doc_id", "crc", "gram"],
            )

    first = stored(texts.mapInArrow(deal, "doc_id bigint, crc bigint, gram bigint"), "first-digit")
    together = stored(first.groupBy("gram").count().where("count > 1"), "common-digits")
    going = looked_up(first, together, ["gram"], together).where("count IS NOT NULL").groupBy("doc_id", "crc").agg(F.collect_set("gram").alias("grams"))
    going = stored(going, "repeated-stretches")

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "text", 1_000_000):
            data, starts = flat_bytes(batch["text"])
            text, a, b, place, gram = suffix_runs(data, starts, depth, stretch)
            grams = batch["grams"].combine_chunks() if isinstance(batch["grams"], pa.ChunkedArray) else batch["grams"]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(grams.offsets.to_numpy()))
            wanted = mixed(grams.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
            kept = np.isin(mixed(gram) + text.astype(np.uint64), wanted)
            text, a, b, place, gram = (x[kept] for x in (text, a, b, place, gram))
            raw = data.tobytes()
            slices = [raw[i : j + depth] for i, j in zip(a.tolist(), b.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(text)), batch["crc"].take(pa.array(text)), pa.array(a - starts[text]),
                    pa.array(gram.view(np.int64)), pa.array((place - a).astype(np.int32)), pa.array(slices, pa.binary()),
                ],
                names=["doc_id", "crc", "at", "gram", "distance", "slice"],
            )

    near = by_wanted(texts, going)[0].join(going, ["doc_id", "crc"])
    slices = near.mapInArrow(travel, "doc_id bigint, crc bigint, at bigint, gram bigint, distance int, slice binary")
    slices = stored(slices.withColumn("slice_id", F.xxhash64("slice", "distance")), "suffix-slices")
    # so few stretches have many slices that every task can hold their list
    many = slices.select("gram", "slice_id").distinct().groupBy("gram").count().where(F.col("count") > SLICES).select("gram")
    many = F.broadcast(stored(many, "common-stretches"))

    def kinds(some: DataFrame) -> DataFrame:
        return some.groupBy("gram", "slice_id").agg(
            F.count(F.lit(1)).alias("times"), F.first("distance").alias("distance"), F.first("slice").alias("slice")
        )

    calls = F.pmod(F.xxhash64("gram"), F.lit(max(1, slices.count() // SLICES)))
    few = kinds(slices.join(many, "gram", "left_anti")).groupBy(calls.alias("call"))
    spans = few.applyInPandas(_repeated(depth), "gram bigint, slice_id bigint, a bigint, b bigint")
    if not many.isEmpty():
        common = stored(kinds(slices.join(many, "gram", "left_semi")), "common-slices")
        spans = spans.unionByName(_repeated_in_many(common, depth))
    return slices.select("doc_id", "crc", "at", "gram", "slice_id").join(spans, ["gram", "slice_id"]).select(
        "doc_id", "crc", (F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b")
    )


def raw_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text; none for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def without_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """All columns of ``docs`` with the repeated passages cut out of ``text``, and ``kept``, ``n_removed``, ``n_spans``.

    Every byte goes that lies in a passage of ``depth`` bytes which starts
    anywhere else too, in the same text or another; passages never reach from
    one text into the next. ``kept`` has the bytes that are left, ``text`` the
    whole characters among them, ``n_spans`` the number of separate cuts. A
    null text stays null and counts as empty. Each row is a text of its own,
    so of repeated rows nothing of ``depth`` bytes or more stays. Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    docs = docs.drop("kept", "n_removed", "n_spans")
    raw = raw_bytes(F.col("text"))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    texts = docs.select(key.alias("doc_id"), F.crc32(raw).alias("crc"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, depth).groupBy("doc_id", "crc").agg(F.collect_set(F.struct("a", "b")).alias("cuts"))
    spans = stored(spans.select("doc_id", "crc", F.col("cuts.a").alias("begin"), F.col("cuts.b").alias("end")), "repeats")

    @F.pandas_udf("text string, kept binary, n_removed bigint, n_spans bigint")
    def cut(text: pd.Series, begin: pd.Series, end: pd.Series) -> pd.DataFrame:
        out = []
        for t, a, b in zip(text, begin, end, strict=True):
            whole = (t or "").encode()
            gone = _covered(a, b) if a is not None else []
            edges = [0, *itertools.chain(*gone), len(whole)]
            kept = b"".join(whole[i:j] for i, j in itertools.batched(edges, 2))
            out.append((kept.decode(errors="ignore") if gone else t, kept, sum(j - i for i, j in gone), len(gone)))
        return pd.DataFrame(out, columns=["text", "kept", "n_removed", "n_spans"])

    row = docs.select(key.alias("doc_id"), F.crc32(raw).alias("crc"), F.struct("*").alias("row"))
    near, far = by_wanted(row, spans)
    text = F.col("row.text")
    near = near.join(spans, ["doc_id", "crc"], "left").select("row", cut(text, "begin", "end").alias("new"))
    same = F.struct(text.alias("text"), raw_bytes(text).alias("kept"), F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"))
    every = near.unionByName(far.select("row", same.alias("new")))
    columns = [F.col("new.text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return every.select(*columns, "new.kept", "new.n_removed", "new.n_spans")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 200 bytes are gone."""
    left = without_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
