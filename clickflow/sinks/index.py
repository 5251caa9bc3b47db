"""File-backed twins of a search index.

An index without document ids is an append-only history: every micro-batch
appends its rows to its own ``batch_id`` partition, tagged with an attempt id
that is unique and increases with write time. A retried batch appends again
under a newer attempt, and readers keep, per batch, only the newest
attempt's rows, so a retry never shows up twice and nothing is deleted. An
index keyed by document id stores, per batch, one row per key, and readers
resolve the newest row per key; this gives upsert semantics on plain Parquet
without a MERGE and without rewriting old files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Append ``df`` as one attempt of batch ``batch_id`` under ``path``."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (df.withColumn("_attempt", F.lit(attempt))
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("append")
     .partitionBy("batch_id")
     .parquet(path))


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Rows of the newest attempt of every batch under ``path``; an empty table
    if nothing was written. ``schema_ddl`` lists the data columns and
    ``batch_id``."""
    from clickflow.sources.topics import _is_directory
    if not _is_directory(spark, path):
        if schema_ddl is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema_ddl)
    reader = spark.read.schema(f"{schema_ddl}, _attempt string") if schema_ddl else spark.read
    rows = reader.parquet(path)
    newest = rows.groupBy("batch_id").agg(F.max("_attempt").alias("_keep"))
    return (rows.join(newest, "batch_id")
            .where(F.col("_attempt") == F.col("_keep"))
            .drop("_attempt", "_keep"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the newest batch of an append-only snapshot history."""
    newest = history.agg(F.max("batch_id").alias("_newest"))
    return history.join(newest, history.batch_id == newest._newest).drop("_newest")


def resolve_latest(deltas: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Newest row per ``key`` by ``order`` across all batch partitions."""
    cols = [c for c in deltas.columns if c != key]
    return (deltas.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
            .select(key, "_r.*"))


def search_index_options(nodes: str, port: int, resource: str,
                         id_column: str | None = None) -> dict[str, str]:
    """Options of the search-index connector. With ``id_column`` a row replaces
    the whole document of that id, so values it lacks do not survive; without it
    every row is a new document."""
    opts = {"es.nodes": nodes, "es.port": str(port), "es.resource": resource}
    if id_column:
        opts["es.mapping.id"] = id_column
        opts["es.write.operation"] = "index"
    return opts


def with_history_ids(snapshot: DataFrame, batch_id: int, key: str) -> DataFrame:
    """Give snapshot rows a document id derived from the batch id and key, so a
    retried batch overwrites its own documents instead of adding copies."""
    return snapshot.withColumn(
        "doc_id", F.concat_ws(":", F.lit(str(batch_id)), F.coalesce(F.col(key).cast("string"),
                                                                    F.lit("null"))))


def write_search_index(df: DataFrame, options: dict[str, str]) -> None:
    """Write rows to a live search index (connector jar on the classpath)."""
    df.write.format("org.elasticsearch.spark.sql").options(**options).mode("append").save()
