"""User-API ingest: fetch health, request outcomes and publishing.

The fetch log holds every attempt with its response. The chosen response of
each request (:func:`stored_responses`) is stored with a number that it keeps,
and messages are made from that stored table, so a later publish neither
refetches nor renumbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.decode import is_json_object

ATTEMPT_COLUMNS = ("fetch_id", "request_id", "attempt", "url", "fetched_at", "status",
                   "elapsed_ms", "content_type", "body")


def attempts(fetches: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); a row logged twice keeps the
    smaller fetch_id."""
    cols = [c for c in ATTEMPT_COLUMNS if c in fetches.columns]
    return (fetches.groupBy("request_id", "attempt")
            .agg(F.min_by(F.struct(*cols), F.col("fetch_id")).alias("a"))
            .select("a.*"))


def status_hourly(fetches: DataFrame) -> DataFrame:
    a = attempts(fetches.select("request_id", "attempt", "fetch_id", "fetched_at", "status",
                                "elapsed_ms"))
    status = F.col("status")
    return (a.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(status == 200, 1)).alias("ok"),
                 F.count(F.when(status == 429, 1)).alias("throttled"),
                 F.count(F.when(status == 503, 1)).alias("unavailable"),
                 F.count(F.when(~status.isin(200, 429, 503), 1)).alias("other_status"),
                 F.count(F.when(status.isNull(), 1)).alias("timeouts"),
                 F.avg("elapsed_ms").alias("avg_elapsed_ms")))


def request_outcomes(fetches: DataFrame) -> DataFrame:
    a = attempts(fetches.select("request_id", "attempt", "fetch_id", "url", "fetched_at",
                                "status"))
    return (a.groupBy("request_id")
            .agg(F.min_by("url", "attempt").alias("url"),
                 F.count(F.lit(1)).cast("int").alias("attempts"),
                 F.max_by("status", "attempt").alias("final_status"),
                 F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("succeeded"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))


def publishable(fetches: DataFrame) -> DataFrame:
    """Successful attempts whose body is one complete JSON object."""
    a = attempts(fetches)
    return a.where((F.col("status") == 200) & is_json_object(F.col("body")))


def unpublishable(fetches: DataFrame) -> DataFrame:
    """Quarantine: attempts that failed or returned an unreadable body."""
    a = attempts(fetches)
    return a.where(~F.coalesce((F.col("status") == 200) & is_json_object(F.col("body")),
                               F.lit(False)))


def stored_responses(fetches: DataFrame) -> DataFrame:
    """The response to publish per request: its earliest successful attempt
    with a usable body by (fetched_at, fetch_id). Stored by request_id before
    publishing, so a retried publish reads this table and never refetches."""
    return (publishable(fetches)
            .groupBy("request_id")
            .agg(F.min_by(F.struct("fetch_id", "fetched_at", "body"),
                          F.struct("fetched_at", "fetch_id")).alias("m"))
            .select("request_id", "m.fetch_id", "m.fetched_at", "m.body"))


def publish_messages(stored: DataFrame, partitions: int = 3) -> DataFrame:
    """One unkeyed message per stored response, round-robin over partitions.

    The partition is the response's number ``seq`` modulo ``partitions``.
    """
    return stored.select(
        "request_id", "seq", F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(None).cast("binary").alias("key"), F.encode("body", "UTF-8").alias("value"),
        F.col("fetched_at").alias("timestamp"))


def as_envelopes(messages: DataFrame, topic: str, partitions: int = 3) -> DataFrame:
    """Topic envelope rows of numbered messages; offsets are dense per partition."""
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        F.floor(F.col("seq") / partitions).cast("long").alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"))
