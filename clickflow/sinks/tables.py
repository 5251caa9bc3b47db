"""Plain table outputs: versioned tables with an atomic switch.

A table is a folder of immutable versions plus pointer files naming them.
Publishing writes a new version completely, then adds a new pointer whose
name sorts after every earlier one; readers follow the newest pointer. Readers
therefore see either the old or the new version, never a half-written one,
old versions stay for rollback, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER_PREFIX = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _stamp() -> str:
    """Name part that sorts by creation time and is unique."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_pointer(spark: SparkSession, table_root: str, version: str) -> None:
    name = f"{table_root.rstrip('/')}/{POINTER_PREFIX}{_stamp()}"
    fs, _, jvm = _fs(spark, name)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_root.rstrip('/')}/.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(name))


def _newest_pointer(spark: SparkSession, table_root: str) -> str | None:
    fs, root, _ = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(root)
                   if s.getPath().getName().startswith(POINTER_PREFIX))
    if not names:
        return None
    fs, path, jvm = _fs(spark, f"{table_root.rstrip('/')}/{names[-1]}")
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def publish_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version under ``table_root`` and switch readers to
    it. Returns the version's path."""
    version = f"{table_root.rstrip('/')}/v-{_stamp()}"
    df.write.parquet(version)
    _write_pointer(df.sparkSession, table_root, version)
    return version


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The version the newest pointer names."""
    version = _newest_pointer(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(version)


def replace_table(df: DataFrame, table_root: str) -> DataFrame:
    """Publish ``df`` as the new content of ``table_root`` (a later run, such as
    a new backfill, replaces what readers see) and return the written table."""
    publish_version(df, table_root)
    return read_current(df.sparkSession, table_root)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table to the new folder ``path`` and return the table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
