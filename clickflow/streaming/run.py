"""Starting and finishing streaming queries.

Jobs take a ``trigger`` argument: a processing-time interval such as
``"5 seconds"``, ``None`` for the default (start each batch when the last
ends), or ``"available"`` to process everything available and stop, which is
how bounded backfills and tests run the same jobs.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE = "available"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    if trigger == AVAILABLE:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    """Block until a bounded run ends; return unbounded queries running."""
    if trigger == AVAILABLE:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def run_on_trigger(query: StreamingQuery) -> None:
    """Let a query on its own trigger read what is there now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off-heap, incremental changelog
    checkpoints), which holds per-user aggregates for very many users
    without garbage-collection pressure. Applies to queries started
    afterwards; a query keeps the provider it started with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                   "true")
