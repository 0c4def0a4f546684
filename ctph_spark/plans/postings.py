"""A stored inverted index of the corpus that is corrected in place and answers lookups of any size.

Each gram of a digest is a posting (key, id): a 64-bit hash of scale and gram,
and one of the digest. A digest without grams has one posting, the hash of its
collapsed parts, so it is found too. Equal hashes of different values only add
candidates, which the exact score rejects.

Postings lie in a catalog table bucketed and sorted by key, digests in one
bucketed by id:

* a small lookup names its keys in the filter, so the scan opens only their
  buckets and reads only the pages that can hold them;
* a large one joins bucket by bucket: the probes are shuffled, the corpus isn't.

Corrections never rewrite postings. New digests come as a further segment of
both tables, and removed digests are listed and left out of answers. Many
segments are merged into one by ``compact``. A view under the index's name
shows the digests that can be found; its properties name the segments, so each
state is published in one step.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D
from ctph_spark.operators import changes as X
from ctph_spark.operators import index as I
from ctph_spark.operators.lookup import MATCH_COLUMNS, score_pairs
from ctph_spark.plans import store
from ctph_spark.session import materialize, work_dir
from ctph_spark.sources import sinks
from ctph_spark.sources.tables import load

#: Up to so many keys are named in a filter; Spark pushes lists of ten to the files as exact values.
FEW_KEYS, LISTED = 1000, 10
#: Digests whose postings fill a bucket (some 100 MB), and the fewest buckets of a table.
BUCKET_DIGESTS, FEWEST_BUCKETS = 80_000, 8
#: Tasks that write the postings of one bucket, so that a gram in very many digests is no single task's work.
WRITERS = 2
MOST_SEGMENTS = 8


@dataclass(frozen=True)
class PostingsIndex:
    """One published state of a stored inverted index."""

    segments: tuple[str, ...]
    removed_folder: str

    def postings(self, spark: SparkSession) -> list[DataFrame]:
        return [spark.table(f"{s}_postings") for s in self.segments]

    def stored_digests(self, spark: SparkSession) -> list[DataFrame]:
        return [spark.table(f"{s}_digests") for s in self.segments]

    def removed(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("digest string").parquet(self.removed_folder)

    def digests(self, spark: SparkSession) -> DataFrame:
        """The digests that can be found."""
        every = reduce(DataFrame.unionByName, self.stored_digests(spark))
        return every.select("digest").join(self.removed(spark), "digest", "left_anti")


def keyed_postings(digests: DataFrame) -> DataFrame:
    """(key, digest) postings of a digest index; one row for a digest without grams.

    Keys that a digest has twice are dropped within its row, so nothing is moved.
    """
    bs, sig, dsig = D.parsed_parts("digest")
    scale = F.col("block_size").cast("bigint")
    keys = F.concat(
        F.transform("grams", lambda g: F.xxhash64(scale, g)),
        F.transform("double_grams", lambda g: F.xxhash64(D.double_scale(scale), g)),
    )
    bare = F.array(F.xxhash64(bs, D.collapse_runs(sig), D.collapse_runs(dsig)))
    has_grams = (F.size("grams") > 0) | (F.size("double_grams") > 0)
    return digests.select(F.explode(F.when(has_grams, F.array_distinct(keys)).otherwise(bare)).alias("key"), "digest")


def _indexed(digests: DataFrame) -> DataFrame:
    """The stored digest index of distinct valid digests."""
    return materialize(I.add_grams(digests).select(*I.DIGEST_INDEX_COLUMNS))


def _save_bucketed(rows: DataFrame, by: str, table: str, folder: str, buckets: int) -> None:
    bucket, writer = F.pmod(F.hash(by), F.lit(buckets)), F.pmod("id", F.lit(WRITERS))
    spread = rows.repartition(buckets * WRITERS, bucket, writer)
    spread.write.bucketBy(buckets, by).sortBy(by).option("path", folder).saveAsTable(table)


def _write_segment(digests: DataFrame, name: str) -> str:
    """Store the postings and the names of distinct digests as a new segment, with buckets that fit a task."""
    buckets = max(FEWEST_BUCKETS, -(-digests.count() // BUCKET_DIGESTS))
    segment, folder = f"{name}_{uuid.uuid4().hex[:12]}", work_dir(digests.sparkSession, "postings")
    named = F.xxhash64("digest").alias("id")
    _save_bucketed(keyed_postings(digests).select("key", named), "key", f"{segment}_postings", f"{folder}/postings", buckets)
    _save_bucketed(digests.select(named, "digest"), "id", f"{segment}_digests", f"{folder}/digests", buckets)
    return segment


def _publish(spark: SparkSession, name: str, segments: tuple[str, ...], removed: DataFrame) -> PostingsIndex:
    folder = f"{work_dir(spark, 'removed-digests')}/digests"
    sinks.save_table(removed.select("digest"), folder)
    every = " UNION ALL ".join(f"SELECT digest FROM {s}_digests" for s in segments)
    text = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('ctph.segments' = '{','.join(segments)}', 'ctph.removed' = '{text}') "
        f"AS SELECT d.digest FROM ({every}) d LEFT ANTI JOIN parquet.`{folder.replace('`', '``')}` r ON d.digest = r.digest"
    )
    return PostingsIndex(segments, folder)


def create_postings(digests: DataFrame, name: str) -> PostingsIndex:
    """Store the inverted index of a digest index under ``name``. ``digests`` is read several times, so it should be stored."""
    spark = digests.sparkSession
    return _publish(spark, name, (_write_segment(digests, name),), spark.createDataFrame([], "digest string"))


def stored_postings(spark: SparkSession, name: str) -> PostingsIndex:
    """The published state of the inverted index ``name``."""
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return PostingsIndex(tuple(found["ctph.segments"].split(",")), found["ctph.removed"])


def correct_postings(spark: SparkSession, name: str, gone: DataFrame, added: DataFrame) -> PostingsIndex:
    """Take the digests ``gone`` out of the index ``name`` and put those of ``added`` in.

    Both hold distinct values in a column ``digest``, and none is in both.
    Digests that are out or in already change nothing, and a call that changes
    nothing publishes no new state.
    """
    now = stored_postings(spark, name)
    held, out = reduce(DataFrame.unionByName, now.stored_digests(spark)).select("digest"), now.removed(spark)
    known = added.join(held, "digest", "left_semi")
    fresh = materialize(added.join(held, "digest", "left_anti"))
    removed = materialize(
        out.join(known, "digest", "left_anti").unionByName(gone.join(held, "digest", "left_semi").join(out, "digest", "left_anti"))
    )
    if fresh.isEmpty() and removed.exceptAll(out).isEmpty() and out.exceptAll(removed).isEmpty():
        return now
    segments = now.segments
    if not fresh.isEmpty():
        segments += (_write_segment(_indexed(fresh), name),)
    index = _publish(spark, name, segments, removed)
    return compact(spark, name) if len(segments) > MOST_SEGMENTS else index


def compact(spark: SparkSession, name: str) -> PostingsIndex:
    """Merge all segments of the index ``name`` into one without its removed digests."""
    return create_postings(_indexed(stored_postings(spark, name).digests(spark)), name)


def _named(column: str, values: list) -> Column:
    """Whether ``column`` is one of a few values, in lists that the files' own filters understand."""
    lists = [values[n : n + LISTED] for n in range(0, len(values), LISTED)]
    return reduce(Column.__or__, [F.col(column).isin(v) for v in lists], F.lit(False))


def _joined(tables: list[DataFrame], wanted: DataFrame, by: str) -> DataFrame:
    """Rows of bucketed tables with their partners in ``wanted``; a few values of ``by`` are named in the scan."""
    few = [r[0] for r in wanted.select(by).distinct().limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        tables = [t.where(_named(by, few)) for t in tables]
    return reduce(DataFrame.unionByName, [t.join(wanted, by) for t in tables])


def lookup_postings(index: PostingsIndex, probes: DataFrame) -> DataFrame:
    """(corpus_digest, probe_digest, score) of all digests in the index that resemble a probe.

    ``probes`` is a digest index of distinct digests. The result is that of
    scoring every pair and keeping scores of at least 1.
    """
    spark = probes.sparkSession
    asked = materialize(keyed_postings(probes).withColumnRenamed("digest", "probe_digest"))
    met = materialize(_joined(index.postings(spark), asked, "key").select("id", "probe_digest").distinct())
    named = _joined(index.stored_digests(spark), met, "id").withColumnRenamed("digest", "corpus_digest").drop("id")
    removed = index.removed(spark).withColumnRenamed("digest", "corpus_digest")
    return score_pairs(named.join(removed, "corpus_digest", "left_anti"), min_score=1).select(*MATCH_COLUMNS)


def corrected_digests(reports: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gone, added): the digests that no report carries any more, and those that changes bring.

    ``reports`` is the report index before the changes. Only the digests of
    changed reports are looked at.
    """
    latest = materialize(X.winners(changes))
    added = materialize(latest.where("w.op = 'upsert'").select(F.col("w.digest").alias("digest")).distinct())
    carried = reports.select("obs_id", "digest")
    touched = carried.join(latest.select("obs_id"), "obs_id", "left_semi").select("digest").distinct()
    kept = carried.join(latest.select("obs_id"), "obs_id", "left_anti").join(touched, "digest", "left_semi").select("digest").distinct()
    return materialize(touched.join(kept, "digest", "left_anti").join(added, "digest", "left_anti")), added


def answer_request_batches(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Keep the corpus's postings under a name, correct them, and answer every batch of lookup requests from them.

    The index ``name`` is created from the reports if it doesn't exist (without
    a name, a new one is). Changes that cannot be applied are stored with the
    reason. One row per batch, requested digest and similar corpus digest.
    """
    current = store.corpus_index(spark, tables_dir)
    name = name or f"corpus_postings_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(name):
        create_postings(current.digests(spark), name)
    changes = load(spark, tables_dir, "index_changes")
    sinks.save_table(X.unusable_changes(changes), f"{work_dir(spark, 'refused-changes')}/changes")
    index = correct_postings(spark, name, *corrected_digests(current.reports(spark), changes))
    requests = I.valid_only(load(spark, tables_dir, "lookup_requests").select("batch_id", "digest")).distinct()
    matches = lookup_postings(index, _indexed(requests.select("digest").distinct()))
    return requests.withColumnRenamed("digest", "probe_digest").join(matches, "probe_digest").select(
        "batch_id", "probe_digest", "corpus_digest", "score"
    )
