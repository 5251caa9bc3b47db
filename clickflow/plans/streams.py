"""Streaming jobs run over the topic exports.

Each function starts the job on a streaming read of the export, lets it
process everything available (a bounded run of the same job that would
otherwise keep running on its trigger), and returns the table it wrote.
Checkpoints and outputs go to a fresh folder under the session's checkpoint
folder, so every call is an independent run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.profiles import FIELDS, resolve_index
from clickflow.session import prepare, run_dir
from clickflow.sinks.index import latest_snapshot, read_batches, resolve_latest
from clickflow.sinks.tables import read_current, replace_table
from clickflow.sources.tables import read_table, table_path
from clickflow.plans.topics import API_PARTITIONS, api_fetch_publish
from clickflow.sources.topics import end_offsets, read_topic_stream
from clickflow.streaming import jobs
from clickflow.streaming.run import AVAILABLE, run_on_trigger, use_rocksdb_state


DELTAS = ("doc_id string, email string, gender string, nationality string, phone string, "
          "first_name string, last_name string, timezone_desc string, city string, country string, "
          "broker_time timestamp, partition int, offset bigint, position int, batch_id bigint")


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    prepare(spark)
    use_rocksdb_state(spark)
    return read_topic_stream(spark, table_path(root, table))


def click_counts_console(spark: SparkSession, root: str) -> DataFrame:
    """Running clicks per user, the complete result re-emitted each batch."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "click-counts-console")
    run_on_trigger(jobs.click_counts_console(src, f"{d}/checkpoint", f"{d}/snapshot",
                                             trigger="5 seconds"))
    try:
        return read_current(spark, f"{d}/snapshot")
    except FileNotFoundError:
        return spark.createDataFrame(
            [], "user_id int, total_clicks bigint, processing_time timestamp")


def click_counts_index_history(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the last batch of the click-count history index."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "click-counts-history")
    jobs.click_counts_history(src, f"{d}/checkpoint", f"{d}/history", trigger=AVAILABLE)
    history = read_batches(spark, f"{d}/history",
                           "user_id int, total_clicks bigint, processed_at timestamp, "
                           "batch_id bigint")
    return latest_snapshot(history).select("batch_id", "user_id", "total_clicks", "processed_at")


def stream_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Offsets each micro-batch covered, per partition."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "stream-batch-audit")
    jobs.batch_audit(src, f"{d}/checkpoint", f"{d}/audit", trigger=AVAILABLE)
    audit = read_batches(spark, f"{d}/audit",
                         "partition int, min_offset bigint, max_offset bigint, records bigint, "
                         "batch_id bigint")
    return audit.select("batch_id", "partition", "min_offset", "max_offset", "records")


def stream_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user in one-minute event-time windows, appended when closed."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "stream-window-count")
    jobs.window_click_counts(src, f"{d}/checkpoint", f"{d}/windows", trigger=AVAILABLE)
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, user_id int, clicks bigint"
    ).parquet(f"{d}/windows")


def stream_static_join(spark: SparkSession, root: str) -> DataFrame:
    """Every click event enriched with its user's country, plan and bot label."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "stream-static-join")
    users = read_table(spark, root, "site_users")
    jobs.enrich_with_users(src, users, f"{d}/checkpoint", f"{d}/enriched", trigger=AVAILABLE)
    return spark.read.schema(
        "partition int, offset bigint, user_id int, timestamp timestamp, action string, "
        "page_url string, country string, plan string, is_bot boolean"
    ).parquet(f"{d}/enriched")


def click_events_file_sink(spark: SparkSession, root: str) -> DataFrame:
    """Typed click events streamed into files partitioned by event date."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "click-events-files")
    jobs.events_to_files(src, f"{d}/checkpoint", f"{d}/events", trigger=AVAILABLE)
    return spark.read.schema(
        "partition int, offset bigint, broker_time timestamp, user_id int, "
        "timestamp timestamp, page_url string, action string, duration_ms bigint, "
        "event_date date"
    ).parquet(f"{d}/events")


def user_last_seen_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-user activity table maintained by upserting changed users each batch."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "user-activity")
    jobs.user_activity_upsert(src, f"{d}/checkpoint", f"{d}/activity", trigger=AVAILABLE)
    deltas = read_batches(spark, f"{d}/activity",
                          "user_id int, events bigint, first_seen timestamp, "
                          "last_seen timestamp, batch_id bigint")
    return resolve_latest(deltas, "user_id", ["batch_id"]).select(
        "user_id", "events", "first_seen", "last_seen")


def stream_dedup_within_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Click events with re-sent copies dropped by event_id within a watermark."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "stream-dedup")
    jobs.dedupe_events(src, f"{d}/checkpoint", f"{d}/kept", trigger=AVAILABLE)
    return spark.read.schema(
        "event_id string, partition int, offset bigint, user_id int, timestamp timestamp, "
        "action string"
    ).parquet(f"{d}/kept")


def topic_tail_from_latest(spark: SparkSession, root: str, start_at: str = "2025-12-05 00:00:00",
                           out: str | None = None) -> DataFrame:
    """Click records that arrived after the job first started at ``start_at`` (UTC).

    The next offset of each partition at that moment is recorded once in
    ``out``; a later call with the same folder reads on from its checkpoint.
    """
    src = _stream(spark, root, "click_messages")
    d = out or run_dir(spark, "topic-tail")
    try:
        starts = read_current(spark, f"{d}/start-offsets")
    except FileNotFoundError:
        there = read_table(spark, root, "click_messages").where(
            F.col("timestamp") < F.lit(start_at).cast("timestamp"))
        starts = replace_table(end_offsets(there), f"{d}/start-offsets")
    jobs.tail_from(src, starts, f"{d}/checkpoint", f"{d}/records", trigger=AVAILABLE)
    return spark.read.schema(
        "partition int, offset bigint, start_offset bigint, key binary, value binary, "
        "timestamp timestamp").parquet(f"{d}/records")


def profile_index_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The user_profiles index after streaming the profile topic into it."""
    src = _stream(spark, root, "profile_messages")
    d = run_dir(spark, "profile-upsert")
    run_on_trigger(jobs.profile_upsert(src, f"{d}/checkpoint", f"{d}/deltas", f"{d}/rejects",
                                       trigger="5 seconds"))
    deltas = read_batches(spark, f"{d}/deltas", DELTAS)
    return resolve_index(read_table(spark, root, "profile_docs"), deltas.drop("doc_id"))


def stream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's session with its events and clicks, written once it was over."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "stream-user-sessions")
    jobs.user_sessions(src, f"{d}/checkpoint", f"{d}/sessions", trigger=AVAILABLE)
    return spark.read.schema("user_id int, session_start timestamp, session_end timestamp, "
                             "events bigint, clicks bigint").parquet(f"{d}/sessions")


def stream_cart_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Reminders for carts whose user neither bought nor added more for thirty minutes."""
    src = _stream(spark, root, "click_messages")
    d = run_dir(spark, "stream-cart-reminders")
    jobs.cart_reminders(src, f"{d}/checkpoint", f"{d}/reminders", trigger=AVAILABLE)
    return spark.read.schema("user_id int, cart_time timestamp, due_at timestamp").parquet(
        f"{d}/reminders")


def api_profiles_to_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The profile flow end to end: user-API responses to the topic, from there to the index.

    New responses are published under ``out``; the topic is read as a stream
    from where the last run with the same folder stopped, and its users replace
    their documents in user_profiles, the last message winning. Users without
    email go to ``<out>/rejects``. Returns the index, with the request that
    wrote each document, null for those that no user touched.
    """
    out = out or run_dir(spark, "api-to-index")
    messages = api_fetch_publish(spark, root, out)
    use_rocksdb_state(spark)
    # Numbers rise with the offset, then the partition: the order of publishing.
    order = ("offset", "partition", "position")
    run_on_trigger(jobs.profile_upsert(read_topic_stream(spark, f"{out}/topic"), f"{out}/checkpoint",
                                       f"{out}/deltas", f"{out}/rejects", "5 seconds", order))
    index = resolve_index(read_table(spark, root, "profile_docs"), read_batches(spark, f"{out}/deltas", DELTAS)
                          .drop("doc_id"), order=order, extra=("partition", "offset"))
    wrote = (F.col("offset") * API_PARTITIONS + F.col("partition")).alias("seq")
    return (index.select("doc_id", *FIELDS, wrote)
            .join(messages.select("seq", "request_id"), "seq", "left")
            .select("doc_id", "request_id", *FIELDS))
