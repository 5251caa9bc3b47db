"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Event times without a zone are UTC instants, and dates are UTC dates, so
    the session zone is pinned. Adaptive execution re-plans joins and
    coalesces shuffle partitions at run time and splits skewed join
    partitions, which matters because one monitor user sends a large share of
    all clicks.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", UTC)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # JSON objects with a repeated key are still objects; the last value wins.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Rows with long texts go to Python in small batches, which bounds its memory.
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, sink tables and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh temporary folder, which is then recorded in the
    session so later calls reuse it. A cluster session without it is an
    error: a machine-local folder is not visible to other executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        root = tempfile.mkdtemp(prefix="clickflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the scratch root and read it back.

    Used for intermediates a job reads several times (parsed events feeding
    sessions and page pairs, flattened profile users feeding history): the
    source is scanned and parsed once, the lineage is cut, and a lost
    executor recomputes nothing upstream of the written table.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
