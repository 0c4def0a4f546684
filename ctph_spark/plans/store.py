"""The stored corpus index that lookups read.

Indexing the corpus is a batch job; lookups then read its output instead
of re-deriving grams from the raw reports. One version of the index is a
folder with three tables:

* ``reports``: one row per report (obs_id, digest, block_size, grams,
  double_grams).
* ``digests``: the same per distinct digest, which is what candidate joins
  read; the one very common digest appears once here.
* ``quarantine``: the rows that could not be indexed, with the reason.

Rows lie together by block size, so a lookup of one digest skips the row
groups that cannot match.

A named index is a table in the catalog. It holds the reports of one version,
and the other two tables lie beside them, so pointing the table to another
folder publishes all tables of a new version in one step. Earlier versions stay
as they are, and readers that have begun finish on theirs. Another session that
has read the table by name sees the new version after ``REFRESH TABLE``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctph_spark.operators import index as I
from ctph_spark.operators import reports as R
from ctph_spark.session import work_dir
from ctph_spark.sources import sinks
from ctph_spark.sources.tables import load, table_path


@dataclass(frozen=True)
class CorpusIndex:
    """One stored version of the index."""

    folder: str

    def reports(self, spark: SparkSession) -> DataFrame:
        return sinks.read_table(spark, f"{self.folder}/reports")

    def digests(self, spark: SparkSession) -> DataFrame:
        return sinks.read_table(spark, f"{self.folder}/digests")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return sinks.read_table(spark, f"{self.folder}/quarantine")


def in_order(index: DataFrame) -> DataFrame:
    """The same index rows in the order of their block sizes, dealt evenly.

    Only ids and digests are moved and sorted. The grams take several times
    their room, so they are computed where the rows end up.
    """
    rows = index.select(*[c for c in ("block_size", "digest", "obs_id") if c in index.columns])
    together = rows.repartitionByRange(*rows.columns).sortWithinPartitions("block_size", "digest")
    return I.add_grams(together).select(*index.columns)


def save_index(index: DataFrame, target: str, mode: str = "error") -> str:
    """Store index rows with equal block sizes together, in files of even size."""
    return sinks.save_table(in_order(index), target, mode=mode)


def write_version(index: DataFrame, quarantine: DataFrame, folder: str) -> CorpusIndex:
    """Store a report index, the index of its distinct digests and what was left out, in a new folder."""
    built = CorpusIndex(folder)
    save_index(index, f"{folder}/reports")
    digests = I.add_grams(built.reports(index.sparkSession).select("digest").distinct())
    save_index(digests.select(*I.DIGEST_INDEX_COLUMNS), f"{folder}/digests")
    sinks.save_table(quarantine, f"{folder}/quarantine")
    return built


def publish_table(spark: SparkSession, name: str, folder: str) -> None:
    """Make the Parquet files in ``folder`` the content of the catalog table ``name``."""
    if spark.catalog.tableExists(name):
        text = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{text}'")
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the files of the catalog table ``name`` lie now."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def publish(spark: SparkSession, name: str, built: CorpusIndex) -> None:
    """Make ``built`` the version that readers of the index ``name`` get from now on."""
    publish_table(spark, name, f"{built.folder}/reports")


def named_index(spark: SparkSession, name: str) -> CorpusIndex:
    """The published version of the index ``name``."""
    return CorpusIndex(table_folder(spark, name).rpartition("/")[0])


_WRITTEN: dict[tuple, str] = {}


def _state(spark: SparkSession, path: str) -> tuple:
    """What changes when the files at ``path`` do, on any file system."""
    fs, p, _ = sinks._fs(spark, path)
    content = fs.getContentSummary(p)
    changed = fs.getFileStatus(p).getModificationTime()
    return str(fs.makeQualified(p)), content.getLength(), content.getFileCount(), changed


def _written_once(spark: SparkSession, tables_dir: str, name: str, write: Callable[[str], object]) -> str:
    """The folder that ``write`` filled from the report table, on first use in this session or after a change."""
    key = (spark.sparkContext.applicationId, name, *_state(spark, table_path(tables_dir, "file_hashes")))
    if key not in _WRITTEN or not sinks.exists(spark, _WRITTEN[key]):
        folder = work_dir(spark, name)
        write(folder)
        _WRITTEN[key] = folder
    return _WRITTEN[key]


def stored_once(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A result over the report table, computed once for the session and read back wherever it is needed."""
    return sinks.read_table(spark, _written_once(spark, tables_dir, name, lambda to: sinks.save_table(build(), to)))


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Reports whose digest is null or invalid: obs_id, the raw digest and the reason."""
    from ctph_spark.functions import digest as D

    # Copies of a report are equal, so the few rows in question can be picked before copies are dropped.
    bad = reports.select("obs_id", "digest", D.digest_error("digest").alias("error")).where(F.col("error").isNotNull())
    return I.dedupe_reports(bad)


def index_reports(reports: DataFrame, folder: str) -> CorpusIndex:
    """Validate and index a report table and store the result in a new folder."""
    return write_version(I.build_index(reports), quarantined_reports(reports), folder)


def corpus_index(spark: SparkSession, tables_dir: str) -> CorpusIndex:
    """The stored index of ``tables_dir``'s report table, built on first use in this session."""
    write = lambda folder: index_reports(load(spark, tables_dir, "file_hashes"), folder)
    return CorpusIndex(_written_once(spark, tables_dir, "corpus-index", write))


def corpus_digests(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Digest index (digest, block_size, grams, double_grams) of the corpus, or of the index ``name``."""
    return (named_index(spark, name) if name else corpus_index(spark, tables_dir)).digests(spark)


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of clean reports."""
    return stored_once(spark, tables_dir, "clean-reports", lambda: R.clean_reports(load(spark, tables_dir, "file_hashes")))


def probe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest index of the distinct valid request digests."""
    return I.digest_index(load(spark, tables_dir, "lookup_requests"))


def most_frequent_indexed_digest(report_index: DataFrame) -> str:
    """The digest with the most rows of a stored report index (ties: smallest).

    The index holds one row per report with its digest already validated
    and trimmed, so only its digest column is read.
    """
    row = (
        report_index.groupBy("digest")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), F.asc("digest"))
        .select("digest")
        .first()
    )
    if row is None:
        raise ValueError("the report index is empty")
    return row["digest"]
