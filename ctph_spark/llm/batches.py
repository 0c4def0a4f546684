"""Arrow batches of text as flat arrays, for tasks that work on many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_text(batches: Iterator[pa.RecordBatch], column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most`` bytes of ``column``, or one row where that alone is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if row > start and held + length > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if batch.num_rows > start:
            yield batch.slice(start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end; null texts are empty."""
    raw = pc.fill_null(column, "").cast(pa.large_binary())
    _, starts, data = raw.buffers()
    starts = np.frombuffer(starts, np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def summed_table(df: DataFrame, fill, size: int, dtype: str) -> np.ndarray:
    """A table of ``size`` numbers, added up over all rows of ``df`` with saturation.

    ``fill(table, batch)`` adds a batch to a task's table. The tables travel
    in 64 parts that are added separately, so what reaches one task or the
    driver depends on ``size`` only. For ``bool`` the sum is "any".
    """
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, dtype)
        for batch in batches:
            fill(table, batch)
        used = [n for n, part in enumerate(np.split(table, parts)) if part.any()]
        blobs = [np.split(table, parts)[n].tobytes() for n in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blobs, pa.binary())], names=["part", "blob"])

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(size // parts, np.int64), 0
        for batch in group:
            part = batch["part"][0].as_py() if batch.num_rows else part
            for blob in batch["blob"]:
                total += np.frombuffer(blob.as_buffer(), dtype)
        top = 1 if dtype == "bool" else np.iinfo(dtype).max
        blob = np.minimum(total, top).astype(dtype).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([blob], pa.binary())], names=["part", "blob"])

    out = np.zeros(size, dtype)
    schema = "part int, blob binary"
    # groups of tasks first, so that one task never gets the parts of all
    few = df.mapInArrow(count, schema).withColumn("_g", F.pmod(F.spark_partition_id(), F.lit(64)))
    some = few.groupBy("part", "_g").applyInArrow(add, schema)
    for row in some.groupBy("part").applyInArrow(add, schema).collect():
        out[row.part * (size // parts) : (row.part + 1) * (size // parts)] = np.frombuffer(row.blob, dtype)
    return out


#: Bits that mark values which occur more than once; more marked values only let more values through.
REPEATED = 1 << 26


def repeated_marks(values: DataFrame) -> np.ndarray:
    """Marks, by leading bits, for the values that occur more than once.

    ``values`` has one column with lists of evenly spread 64-bit hashes. Each
    task packs its distinct values by range, one row for each range, so the
    shuffle moves 8 bytes a value and a value that is everywhere travels once
    from each task. What comes back has a fixed size. Test a value with
    ``is_marked``.
    """
    ranges = 1 << (4 * int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    ranges = min(max(ranges, 64), REPEATED // 8)
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        found = np.repeat(found, np.minimum(times, 2))
        cuts = np.searchsorted(found >> shift, np.arange(ranges + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        blobs = [found[cuts[n] : cuts[n + 1]].tobytes() for n in used]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blobs, pa.binary())], names=["part", "blob"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) > 1_000_000:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def mark(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], 0
        for batch in group:
            part = batch["part"][0].as_py() if batch.num_rows else part
            held += [np.frombuffer(blob.as_buffer(), np.uint64) for blob in batch["blob"]]
        found = np.sort(np.concatenate(held))
        bits = np.zeros(REPEATED // ranges, np.uint8)
        bits[((found[1:][found[1:] == found[:-1]] >> np.uint64(38)) % np.uint64(len(bits))).astype(np.int64)] = 1
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["part", "blob"])

    schema = "part int, blob binary"
    out = np.zeros(REPEATED // 8, np.uint8)
    size = len(out) // ranges
    for row in values.mapInArrow(pack, schema).groupBy("part").applyInArrow(mark, schema).collect():
        out[row.part * size : (row.part + 1) * size] = np.frombuffer(row.blob, np.uint8)
    return out


def is_marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = (values >> np.uint64(38)).astype(np.int64)
    return (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


#: Bits that mark documents a later pass needs; more marked documents only let more rows through.
MARKED = 1 << 24


def _place(ids: pa.Array) -> np.ndarray:
    return mixed(ids.to_numpy(zero_copy_only=False).astype(np.uint64)) >> np.uint64(64 - MARKED.bit_length() + 1)


def wanted_marks(wanted: DataFrame) -> np.ndarray:
    """Marks, of a fixed size, for each ``doc_id`` of ``wanted``. Test ids with ``may_be_wanted``."""

    def mark(table: np.ndarray, batch: pa.RecordBatch) -> None:
        table[_place(batch["doc_id"])] = True

    return np.packbits(summed_table(wanted.select("doc_id"), mark, MARKED, "bool"))


def may_be_wanted(marks: np.ndarray, ids: pa.Array) -> np.ndarray:
    place = _place(ids).astype(np.int64)
    return (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def by_wanted(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows that may have a ``doc_id`` of ``wanted``, and rows that surely have none.

    The choice is made where the rows are read, so a join with ``wanted``
    needs to shuffle few other texts. It still has to make the choice exact:
    the marks have a fixed size. Both ``doc_id`` columns are free of nulls.
    """
    marks = docs.sparkSession.sparkContext.broadcast(wanted_marks(wanted))

    def chosen(value: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_be_wanted(marks.value, batch["doc_id"]) == value))

        return docs.mapInArrow(choose, docs.schema)

    return chosen(True), chosen(False)
