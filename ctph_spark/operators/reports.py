"""Report hygiene and catalogs over the raw report table.

Each job is a projection plus at most one or two hash aggregates; all
aggregates are partial-then-final, so the very common file (about a tenth of
all reports) is pre-aggregated inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D
from ctph_spark.operators.index import dedupe_reports

CLEAN_COLUMNS = (
    "obs_id", "sha256", "digest", "digest_error", "file_size", "file_type", "feed_id",
    "first_seen", "ingested_at", "verdict", "family_tag",
)


def norm_text(c: str) -> F.Column:
    """Trimmed (space, tab, CR, LF) and lower-cased; null stays null."""
    return F.lower(F.btrim(F.col(c), F.lit(D.TRIM_CHARS)))


def clean_reports(reports: DataFrame) -> DataFrame:
    """One clean row per report: copies dropped, hashes and labels normalized, digest checked."""
    err = D.digest_error("digest")
    tag = norm_text("family_tag")
    return dedupe_reports(reports).select(
        "obs_id",
        norm_text("sha256").alias("sha256"),
        F.when(err.isNull(), D.trim_digest("digest")).alias("digest"),
        err.alias("digest_error"),
        "file_size",
        "file_type",
        "feed_id",
        "first_seen",
        "ingested_at",
        norm_text("verdict").alias("verdict"),
        F.when(tag != "", tag).alias("family_tag"),
    )


def valid_reports(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("digest").isNotNull())


def digest_labels(clean: DataFrame) -> DataFrame:
    """(digest, label): the most frequent family tag over each digest's reports, ties to the smallest; untagged ones left out."""
    tagged = valid_reports(clean).where(F.col("family_tag").isNotNull())
    counts = tagged.groupBy("digest", "family_tag").agg(F.count("*").alias("n"))
    best = counts.groupBy("digest").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("family_tag").alias("t"))).alias("b"))
    return best.select("digest", F.col("b.t").alias("label"))


def repaired_digests(reports: DataFrame) -> DataFrame:
    """A digest for every report that came without a valid one: obs_id, digest, repaired_digest and its source.

    ``path``: the command-line tool appends a comma and the file's path, so
    what stands before the first comma is tried first. ``same_file``: else the
    valid digest that most reports of the same sha256 carry, ties to the
    smallest. ``none``: nothing tells the digest, and it stays null.
    """
    rows = dedupe_reports(reports).select("obs_id", norm_text("sha256").alias("sha256"), "digest")
    before = F.substring_index("digest", ",", 1)
    bad = rows.where(D.digest_error("digest").isNotNull()).withColumn(
        "cut", F.when(D.digest_error(before).isNull(), D.trim_digest(before))
    )
    asked = bad.where(F.col("cut").isNull() & F.col("sha256").isNotNull()).select("sha256").distinct()
    valid = rows.where(D.digest_error("digest").isNull()).select("sha256", D.trim_digest("digest").alias("known"))
    counts = valid.join(asked, "sha256", "left_semi").groupBy("sha256", "known").agg(F.count("*").alias("n"))
    best = counts.groupBy("sha256").agg(F.min(F.struct((-F.col("n")).alias("neg"), "known")).alias("b"))
    found = bad.join(best, "sha256", "left").withColumn("known", F.col("b.known"))
    return found.select(
        "obs_id",
        "digest",
        F.coalesce("cut", "known").alias("repaired_digest"),
        F.when(F.col("cut").isNotNull(), "path").when(F.col("known").isNotNull(), "same_file").otherwise("none").alias("source"),
    )


def block_size_histogram(reports: DataFrame) -> DataFrame:
    """Reports per block size of a valid digest and their share of all valid reports."""
    bs, _, _ = D.parsed_parts("digest")
    counts = (
        dedupe_reports(reports.select("obs_id", "digest"))
        .where(D.digest_error("digest").isNull())
        .groupBy(bs.alias("block_size"))
        .agg(F.count("*").alias("n_reports"))
    )
    from pyspark.sql import Window

    # The window spans one row per block size: a few dozen rows at most.
    total = F.sum("n_reports").over(Window.partitionBy())
    return counts.select("block_size", "n_reports", (F.col("n_reports") / total).alias("share"))


def distinct_digest_catalog(clean: DataFrame) -> DataFrame:
    """Per distinct valid digest: reports, files, feeds, first and last sighting."""
    return valid_reports(clean).groupBy("digest").agg(
        F.count("*").alias("n_reports"),
        F.countDistinct("sha256").alias("n_files"),
        F.countDistinct("feed_id").alias("n_feeds"),
        F.min("first_seen").alias("first_seen"),
        F.max("first_seen").alias("last_seen"),
    )


def invalid_digest_report(clean: DataFrame, feeds: DataFrame) -> DataFrame:
    """Malformed or missing digests per feed and reason."""
    bad = clean.where(F.col("digest_error").isNotNull()).groupBy("feed_id", "digest_error").agg(
        F.count("*").alias("n_reports"), F.min("obs_id").alias("example_obs_id")
    )
    # The feed list is a small dimension table (one row per feed).
    names = F.broadcast(feeds.select("feed_id", "feed_name"))
    return bad.join(names, "feed_id", "left").select(
        "feed_id", "feed_name", "digest_error", "n_reports", "example_obs_id"
    )


def sha256_digest_conflicts(clean: DataFrame) -> DataFrame:
    """Files (sha256) reported with two or more different valid digests."""
    rows = valid_reports(clean).where(F.col("sha256").isNotNull())
    per_file = rows.groupBy("sha256").agg(
        F.count("*").alias("n_reports"),
        F.sort_array(F.collect_set("digest")).alias("digests"),
    )
    return per_file.where(F.size("digests") >= 2).select(
        "sha256", F.size("digests").cast("bigint").alias("n_digests"), "digests", "n_reports"
    )


def shared_digest_files(clean: DataFrame) -> DataFrame:
    """Digests carried by two or more different files."""
    return (
        valid_reports(clean)
        .groupBy("digest")
        .agg(F.countDistinct("sha256").alias("n_files"), F.count("*").alias("n_reports"))
        .where(F.col("n_files") >= 2)
    )


def feed_overlap(clean: DataFrame) -> DataFrame:
    """Files reported in common by each pair of feeds, and their Jaccard index.

    Files are first reduced to distinct (file, feed) rows. A file reported by
    f feeds yields f(f-1)/2 feed pairs; f is bounded by the number of feeds,
    so the pair expansion is bounded per file and spread over all files.
    """
    ff = clean.where(F.col("sha256").isNotNull()).select("sha256", "feed_id").distinct()
    per_feed = ff.groupBy("feed_id").agg(F.count("*").alias("n_files"))
    a = ff.select("sha256", F.col("feed_id").alias("feed_a"))
    b = ff.select("sha256", F.col("feed_id").alias("feed_b"))
    shared = (
        a.join(b, "sha256")
        .where(F.col("feed_a") < F.col("feed_b"))
        .groupBy("feed_a", "feed_b")
        .agg(F.count("*").alias("n_shared"))
    )
    na = per_feed.select(F.col("feed_id").alias("feed_a"), F.col("n_files").alias("na"))
    nb = per_feed.select(F.col("feed_id").alias("feed_b"), F.col("n_files").alias("nb"))
    return shared.join(na, "feed_a").join(nb, "feed_b").select(
        "feed_a", "feed_b", "n_shared",
        (F.col("n_shared") / (F.col("na") + F.col("nb") - F.col("n_shared"))).alias("jaccard"),
    )


def utc_day(at: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(at) if isinstance(at, str) else at) / 86400).cast("int"))


def approx_distinct_digests_per_feed_day(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct digests per feed and UTC day of first sighting.

    ``rsd`` 0.02 keeps every group within 10% (five standard errors); small
    groups fall in the sketch's linear-counting range and come out near exact.
    """
    rows = valid_reports(clean).where(F.col("first_seen").isNotNull())
    return rows.groupBy("feed_id", utc_day("first_seen").alias("day")).agg(
        F.approx_count_distinct("digest", rsd).cast("double").alias("est_digests")
    )


def watch_entries(watchlist: DataFrame) -> DataFrame:
    """Active watchlist entries whose trimmed digest is valid."""
    return (
        watchlist.where(F.col("active") & D.digest_error("digest").isNull())
        .withColumn("digest", D.trim_digest("digest"))
    )
