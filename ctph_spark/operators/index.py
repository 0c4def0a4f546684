"""Index building: validation, run collapsing, 7-gram index and inverted index.

All of it is built-in Spark expressions over the rows, so every step is a
narrow (map-only) transformation except the de-duplications, which are
hash aggregates with map-side partial aggregation: the one very common
digest is collapsed inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctph_spark.functions import digest as D

INDEX_COLUMNS = ("obs_id", "digest", "block_size", "grams", "double_grams")
DIGEST_INDEX_COLUMNS = ("digest", "block_size", "grams", "double_grams")


def dedupe_reports(reports: DataFrame, key: str = "obs_id") -> DataFrame:
    """One row per ``key``; repeated deliveries of a report are identical copies."""
    return reports.dropDuplicates([key])


def with_parsed(df: DataFrame, col: str = "digest") -> DataFrame:
    """Replace ``col`` by its trimmed value and add block_size, sig, double_sig and error.

    The parts are null when the digest is invalid; ``error`` names the first
    failing rule (null when valid).
    """
    err = D.digest_error(col)
    bs, sig, dsig = D.parsed_parts(col)
    valid = err.isNull()
    return (
        df.withColumn("error", err)
        .withColumn("block_size", F.when(valid, bs))
        .withColumn("sig", F.when(valid, sig))
        .withColumn("double_sig", F.when(valid, dsig))
        .withColumn(col, D.trim_digest(col))
    )


def parse_digests(reports: DataFrame) -> DataFrame:
    """Validate each report's digest and split valid ones into their parts."""
    return with_parsed(dedupe_reports(reports)).select(
        "obs_id", "digest", "block_size", "sig", "double_sig", "error"
    )


def normalize_digests(reports: DataFrame) -> DataFrame:
    """Valid digests with runs of four or more equal characters cut to three."""
    parsed = parse_digests(reports).where(F.col("error").isNull())
    return parsed.select(
        "obs_id",
        "digest",
        "block_size",
        D.collapse_runs("sig").alias("sig_norm"),
        D.collapse_runs("double_sig").alias("double_sig_norm"),
    )


def add_grams(df: DataFrame, digest_col: str = "digest") -> DataFrame:
    """Add block_size, grams and double_grams computed from a valid digest column."""
    bs, sig, dsig = D.parsed_parts(digest_col)
    return D.with_gram_columns(
        df.withColumn("block_size", bs), D.collapse_runs(sig), D.collapse_runs(dsig)
    )


def valid_only(df: DataFrame, col: str = "digest") -> DataFrame:
    """Rows whose digest is valid, with the digest trimmed."""
    return df.where(D.digest_error(col).isNull()).withColumn(col, D.trim_digest(col))


def build_index(reports: DataFrame) -> DataFrame:
    """One index row per distinct obs_id with a valid digest."""
    rows = valid_only(dedupe_reports(reports).select("obs_id", "digest"))
    return add_grams(rows).select(*INDEX_COLUMNS)


def distinct_digests(df: DataFrame, col: str = "digest") -> DataFrame:
    """Distinct valid trimmed digests of ``df``, as a single ``digest`` column."""
    return valid_only(df.select(F.col(col).alias("digest"))).distinct()


def digest_index(df: DataFrame, col: str = "digest") -> DataFrame:
    """Index rows (digest, block_size, grams, double_grams) of the distinct valid digests."""
    return add_grams(distinct_digests(df, col)).select(*DIGEST_INDEX_COLUMNS)


def build_text_index(reports: DataFrame) -> DataFrame:
    """Readable string 7-grams in position order, duplicates kept and runs not collapsed."""
    rows = valid_only(dedupe_reports(reports))
    bs, sig, dsig = D.parsed_parts("digest")
    return (
        rows.withColumn("block_size", bs)
        .withColumn("sig", sig)
        .withColumn("double_sig", dsig)
        .withColumn("grams", D.text_grams("sig"))
        .withColumn("double_grams", D.text_grams("double_sig"))
    )


def postings(index: DataFrame, digest_col: str = "digest", with_part: bool = False) -> DataFrame:
    """Inverted index rows (digest, [part,] scale, gram) of a digest index.

    Part 1 is the signature at scale = block size, part 2 the double
    signature at scale = 2 x block size. One generator expands both parts,
    so each input row is read once.
    """
    bs = F.col("block_size")
    dscale = D.double_scale(bs)
    entries = F.concat(
        F.transform("grams", lambda g: F.struct(F.lit(1).alias("part"), bs.alias("scale"), g.alias("gram"))),
        F.transform(
            "double_grams", lambda g: F.struct(F.lit(2).alias("part"), dscale.alias("scale"), g.alias("gram"))
        ),
    )
    out = index.select(F.col(digest_col).alias(digest_col), F.inline(entries))
    cols = [digest_col, "part", "scale", "gram"] if with_part else [digest_col, "scale", "gram"]
    return out.select(*cols)


def explode_index(reports: DataFrame) -> DataFrame:
    """Inverted index of the distinct valid digests: one row per (digest, part, gram)."""
    return postings(digest_index(reports), with_part=True)
