"""Batch jobs over topic layout, consumer commits and the user-API fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import api, topics
from clickflow.session import prepare, run_dir, stage
from clickflow.sinks.tables import replace_table
from clickflow.sinks.topics import numbered_once, write_topic
from clickflow.sources.tables import (
    CLICK_TOPIC, PROFILE_TOPIC, TOPIC_TABLES, read_table, table_path,
)
from clickflow.sources.topics import read_topic

REPLAY_GROUP = "dashboard-replay"
API_PARTITIONS = 3


def _topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return read_topic(spark, table_path(root, TOPIC_TABLES[topic]))


def _all_topics(spark: SparkSession, root: str) -> list[DataFrame]:
    prepare(spark)
    return [_topic(spark, root, t) for t in TOPIC_TABLES]


def _commits(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "consumer_commits")


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records, offset bounds, payload bytes and broker-time bounds per partition."""
    return topics.partition_stats(topics.topic_records(*_all_topics(spark, root)))


def topic_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and payload bytes per topic partition and broker minute."""
    return topics.throughput_per_minute(topics.topic_records(*_all_topics(spark, root)))


def topic_read_offset_range(spark: SparkSession, root: str) -> DataFrame:
    """Click records inside the per-partition ranges the replay group committed."""
    ranges = topics.group_ranges(_commits(spark, root), REPLAY_GROUP, CLICK_TOPIC)
    return topics.read_offset_ranges(_topic(spark, root, CLICK_TOPIC), ranges)


def topic_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Each group's unread range per partition of the topics it consumes."""
    records = topics.topic_records(*_all_topics(spark, root))
    return topics.backlog(_commits(spark, root), records)


def commit_batch_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offset range each commit covered and how many records lay in it."""
    from clickflow.session import stage
    records = stage(topics.topic_records(*_all_topics(spark, root))
                    .select("topic", "partition", "offset"), "topic-records")
    return topics.commit_ranges(_commits(spark, root), records)


def commit_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's offset backwards."""
    return topics.rewinds(_commits(spark, root))


def consumer_lag_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Lag at every commit: records already in the partition but not consumed."""
    frames = _all_topics(spark, root)
    records = frames[0].select("topic", "partition", "offset", "timestamp")
    for f in frames[1:]:
        records = records.unionByName(f.select("topic", "partition", "offset", "timestamp"))
    return topics.lag_timeline(_commits(spark, root), records)


def _fetches(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "api_fetches")


def api_fetch_status_hourly(spark: SparkSession, root: str) -> DataFrame:
    """User-API ingest health per hour: attempts by outcome, mean response time."""
    return api.status_hourly(_fetches(spark, root))


def api_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request: attempts, final status, success and duration."""
    return api.request_outcomes(_fetches(spark, root))


def api_fetch_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish each successful user-API response once on the profile topic.

    Unusable attempts go to ``<out>/quarantine``; the chosen response per
    request is stored in ``<out>/responses`` before anything is published;
    messages, round-robin over three partitions in fetch order, are appended
    to the topic folder ``<out>/topic``. A later run with the same folder adds
    the responses that are new, behind those published before. Returns all
    published messages.
    """
    out = out or run_dir(spark, "api-publish")
    fetches = _fetches(spark, root)
    replace_table(api.unpublishable(fetches), f"{out}/quarantine")
    stored = numbered_once(api.stored_responses(fetches), ["request_id"],
                           ["fetched_at", "request_id"], f"{out}/responses")
    messages = api.publish_messages(stored, API_PARTITIONS)
    write_topic(api.as_envelopes(messages, PROFILE_TOPIC, API_PARTITIONS), f"{out}/topic")
    return messages
