"""Writing tables so that readers never see a partial result.

A table is a folder of Parquet files. It is written to a staging folder
beside the target and moved into place by one folder rename once every task
has committed, so a failed write leaves the target as it was. The staging
folder's name starts with an underscore: should the job die before the rename,
readers of the folder around it skip what was left there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TargetExists(FileExistsError):
    """The target table exists and overwriting was not asked for."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def save_table(df: DataFrame, target: str, mode: str = "error") -> str:
    """Write ``df`` as a Parquet table at ``target``.

    mode "error" (the default) refuses an existing target and leaves it
    untouched. mode "overwrite" replaces it as a whole: the previous table
    is moved aside to ``<target>.replaced-<id>`` (kept, not deleted) and the
    new one moved in.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = df.sparkSession
    if mode == "error" and exists(spark, target):
        raise TargetExists(f"table already exists: {target}")
    run = uuid.uuid4().hex[:12]
    parent, _, _ = target.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{run}" if parent else f"_staging-{run}"
    try:
        df.write.mode("error").parquet(staging)
    except Exception:
        fs, p, _ = _fs(spark, staging)
        if fs.exists(p):
            fs.delete(p, True)  # the staging folder was made by this call
        raise
    fs, tgt, jvm = _fs(spark, target)
    if fs.exists(tgt):
        if mode == "error":
            raise TargetExists(f"table appeared while writing: {target}")
        fs.rename(tgt, jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.replaced-{run}"))
    parent = tgt.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), tgt):
        raise OSError(f"could not move {staging} to {target}")
    return target


def read_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
