"""Spark session settings and the shared work folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; UTC keeps day buckets stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ctph_spark") -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "12g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. A
    local session without it gets a fresh temporary folder, since everything
    runs on one machine there.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="ctph-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared work area for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The rows are persisted while the checkpoint is written, so they are
    computed once (an unpersisted reliable checkpoint computes them twice),
    and released afterwards; readers then use the checkpoint files, which
    survive the loss of any executor.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
