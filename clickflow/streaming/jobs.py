"""Streaming jobs over topic envelopes.

Every job takes a streaming DataFrame of envelopes (see
:mod:`clickflow.sources.topics`), a checkpoint location and an output
location, and returns the started :class:`StreamingQuery`. Offsets and
operator state live in the checkpoint, so a restarted job resumes where it
stopped; outputs are either Spark's exactly-once file sink or batch writes
keyed by the micro-batch id, so a retried batch never leaves duplicates.

Whole-row copies of a record share (partition, offset) and are dropped by it,
without a watermark: partitions may lag behind each other by days, and a
watermark would drop the records of those that do. The state is one entry of
two numbers per record of the export. A live topic never repeats a record, so
its jobs pass ``copies=False`` and keep no such state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.clicks import parse_clicks
from clickflow.functions.profiles import profile_users
from clickflow.operators.clicks import click_counts, is_action
from clickflow.operators.profiles import FIELDS, USER_ORDER, VERSION_FIELDS, has_email
from clickflow.sinks.index import read_batches, write_batch_partition
from clickflow.sinks.tables import publish_version
from clickflow.sources.topics import bounded_broadcast
from clickflow.streaming.run import finish, with_trigger

RECORD = ["partition", "offset"]


def _events(envelopes: DataFrame, fields, copies: bool = True) -> DataFrame:
    """Parsed events, each record once."""
    events = parse_clicks(envelopes, fields, ("partition", "offset", "broker_time"))
    return events.dropDuplicates(RECORD) if copies else events


def running_click_counts(envelopes: DataFrame, stamp: str = "processing_time",
                         copies: bool = True) -> DataFrame:
    """Clicks per user since the query began, stamped with the batch time."""
    events = _events(envelopes, ("user_id", "action"), copies)
    return click_counts(events).withColumn(stamp, F.current_timestamp())


def click_counts_console(envelopes: DataFrame, checkpoint: str, snapshot_path: str | None = None,
                         trigger: str | None = "5 seconds", rows: int = 20) -> StreamingQuery:
    """Running click counts; the complete result is re-emitted every batch.

    Each batch prints up to ``rows`` rows untruncated, as the console sink
    does, and, when ``snapshot_path`` is given, publishes the complete result
    as the new version of a snapshot table (read it with
    :func:`clickflow.sinks.tables.read_current`); a retried batch simply
    publishes the same snapshot again.
    """
    counts = running_click_counts(envelopes, "processing_time")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if rows:
                batch.show(rows, truncate=False)
            if snapshot_path:
                publish_version(batch, snapshot_path)
        finally:
            batch.unpersist()

    writer = (counts.writeStream.outputMode("complete").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def click_counts_history(envelopes: DataFrame, checkpoint: str, history_path: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Append each batch's complete snapshot of the running counts to a history
    index, tagged with the batch id (default trigger: back-to-back batches)."""
    counts = running_click_counts(envelopes, "processed_at")

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, history_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def click_counts_to_database(envelopes: DataFrame, checkpoint: str, url: str, table: str,
                             properties: dict | None = None,
                             trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep the running click counts in a database table over JDBC."""
    from clickflow.sinks.database import replace_table_jdbc
    counts = running_click_counts(envelopes).drop("processing_time")

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_table_jdbc(batch, url, table, properties)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def batch_audit(envelopes: DataFrame, checkpoint: str, audit_path: str,
                trigger: str | None = None) -> StreamingQuery:
    """Record, per micro-batch and partition, which offsets the batch covered.

    A record's copies are dropped across batches, so every offset is counted
    in exactly one batch.
    """
    ids = envelopes.select(*RECORD).dropDuplicates(RECORD)

    def audit(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.groupBy("partition")
                .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                     F.count_distinct("offset").alias("records")))
        write_batch_partition(rows, batch_id, audit_path)

    writer = ids.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)


def window_click_counts(envelopes: DataFrame, checkpoint: str, out_path: str,
                        size: str = "1 minute", delay: str = "10 minutes",
                        trigger: str | None = None) -> StreamingQuery:
    """Clicks per user in event-time windows, each window appended once it closes."""
    clicks = (parse_clicks(envelopes, ("user_id", "timestamp", "action"))
              .where((F.col("action") == "click") & F.col("timestamp").isNotNull())
              .withWatermark("timestamp", delay)
              .dropDuplicatesWithinWatermark(["partition", "offset"]))
    windows = (clicks.groupBy(F.window("timestamp", size).alias("w"), "user_id")
               .agg(F.count(F.lit(1)).alias("clicks"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "user_id", "clicks"))
    writer = (windows.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def _by_session(events: DataFrame, gap: str, *totals) -> DataFrame:
    """Totals over each user's events that follow each other by ``gap`` at most.

    Spark merges the events of a session before the shuffle, so a user who
    sends a third of all events costs a task one row, not one per event.
    """
    events.sparkSession.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return events.groupBy(F.session_window("timestamp", gap).alias("w"), "user_id").agg(*totals)


def user_sessions(envelopes: DataFrame, checkpoint: str, out_path: str, gap: str = "30 minutes",
                  delay: str = "10 minutes", trigger: str | None = None) -> StreamingQuery:
    """Append each user's session to a table as soon as it is over.

    Open sessions are kept in the checkpoint. Event time must pass a session's
    end by ``delay`` before it is written, and it never changes afterwards;
    events that come later than that are left out.
    """
    events = (parse_clicks(envelopes, ("user_id", "timestamp", "action"))
              .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
              .withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD))
    # An event a whole gap after the one before begins a new session.
    closed = _by_session(events, f"{gap} -1 microsecond", F.count(F.lit(1)).alias("events"),
                         F.count_if(is_action("click")).alias("clicks"))
    writer = (closed.select("user_id", F.col("w.start").alias("session_start"),
                            (F.col("w.end") + F.expr("interval 1 microsecond")).alias("session_end"),
                            "events", "clicks")
              .writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def cart_reminders(envelopes: DataFrame, checkpoint: str, out_path: str, wait: str = "30 minutes",
                   delay: str = "10 minutes", trigger: str | None = None) -> StreamingQuery:
    """Append a reminder for each cart that its user left alone for ``wait``.

    Cart events and purchases of a user are one session while each follows
    within ``wait``. Only the last event of such a session can have been left
    alone, so state is one row per user and no two events are ever joined.
    """
    added, bought = (F.when(is_action(a), F.col("timestamp")) for a in ("add_to_cart", "purchase"))
    # Every event moves time on, not only these steps. A condition on the event
    # time cannot be moved in front of the watermark, so the others are seen there.
    step = F.when(F.col("timestamp").isNotNull(),
                  F.col("user_id").isNotNull() & F.col("action").isin("add_to_cart", "purchase"))
    steps = (parse_clicks(envelopes, ("user_id", "timestamp", "action"))
             .withWatermark("timestamp", delay).where(step))
    runs = _by_session(steps, wait, F.max(added).alias("cart_time"), F.max(bought).alias("bought"))
    left = runs.where(F.col("cart_time").isNotNull()
                      & (F.col("bought").isNull() | (F.col("bought") < F.col("cart_time"))))
    writer = (left.select("user_id", "cart_time",
                          (F.col("cart_time") + F.expr(f"interval {wait}")).alias("due_at"))
              .writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def enrich_with_users(envelopes: DataFrame, users: DataFrame, checkpoint: str, out_path: str,
                      trigger: str | None = None, broadcast_rows: int = 1_000_000,
                      salt_buckets: int = 16) -> StreamingQuery:
    """Attach country, plan and bot label from a static user table to every event.

    The user table is counted once at start: up to ``broadcast_rows`` rows it
    is broadcast. A larger table is joined by shuffle, and because streaming
    has no adaptive skew handling, a hot user would land in one task per
    micro-batch; so events get a salt from their record id and every user
    row is repeated once per salt value, spreading a hot user over
    ``salt_buckets`` tasks.
    """
    events = _events(envelopes, ("user_id", "timestamp", "action", "page_url"))
    dim = users.select(F.col("user_id").alias("_uid"), "country", "plan", "is_bot")
    if dim.limit(broadcast_rows + 1).count() <= broadcast_rows:
        joined = events.join(F.broadcast(dim), events.user_id == dim._uid, "left")
    else:
        salted = events.withColumn(
            "_salt", F.pmod(F.xxhash64("partition", "offset"), F.lit(salt_buckets)).cast("int"))
        dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        joined = salted.join(dim, (salted.user_id == dim._uid) & (salted._salt == dim._salt),
                             "left")
    enriched = joined.select("partition", "offset", "user_id", "timestamp", "action", "page_url",
                             "country", "plan", "is_bot")
    writer = (enriched.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def events_to_files(envelopes: DataFrame, checkpoint: str, out_path: str,
                    fmt: str = "parquet", trigger: str | None = None) -> StreamingQuery:
    """Typed click events into a folder partitioned by UTC event date.

    The file sink commits each batch's files in its metadata log, so restarts
    and retries leave every record exactly once; ``fmt`` passes through to
    other file formats.
    """
    events = _events(envelopes, ("user_id", "timestamp", "page_url", "action", "duration_ms"))
    typed = events.withColumn("event_date", F.to_date("timestamp"))
    writer = (typed.writeStream.outputMode("append").format(fmt)
              .partitionBy("event_date")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def user_activity_upsert(envelopes: DataFrame, checkpoint: str, table_path: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Per-user events, first and last seen; each batch upserts changed users only.

    Update mode hands each batch just the users whose aggregates changed;
    they are stored in the batch's own partition and readers keep the newest
    row per user.
    """
    events = _events(envelopes, ("user_id", "timestamp")).where(F.col("user_id").isNotNull())
    activity = (events.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.min("timestamp").alias("first_seen"),
                     F.max("timestamp").alias("last_seen")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, table_path)

    writer = (activity.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def dedupe_events(envelopes: DataFrame, checkpoint: str, out_path: str,
                  delay: str = "1 hour", trigger: str | None = None) -> StreamingQuery:
    """Drop re-sent events by event_id, holding state within an event-time watermark.

    Records without event_id or event time cannot be matched and pass
    through once each.
    """
    fields = ("user_id", "timestamp", "action", "event_id")
    keep = ("partition", "offset", "broker_time")
    events = parse_clicks(envelopes, fields, keep)
    keyed = (events.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
             .withWatermark("timestamp", delay)
             .dropDuplicatesWithinWatermark(["event_id"]))
    unkeyed = (events.where(F.col("event_id").isNull() | F.col("timestamp").isNull())
               .dropDuplicates(RECORD))
    cols = ["event_id", "partition", "offset", "user_id", "timestamp", "action"]
    kept = keyed.select(*cols).unionByName(unkeyed.select(*cols))
    writer = (kept.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)


def profile_upsert(envelopes: DataFrame, checkpoint: str, deltas_path: str, rejects_path: str,
                   trigger: str | None = "5 seconds", order=USER_ORDER) -> StreamingQuery:
    """Upsert flattened profile users into the profile index, keyed by email.

    Each batch is reduced to one winner per email, the last by ``order``, and stored in its own partition of
    the index deltas; users without email go to the reject output. Readers
    resolve the newest row per email over the old documents and all deltas,
    which also absorbs copies of a record; :func:`read_rejects` drops those
    of rejected users.
    """
    users = profile_users(envelopes, FIELDS, distinct=False)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["partition", "offset", "position"]).persist()
        winners = (batch.where(has_email())
                   .groupBy("email")
                   .agg(F.max_by(F.struct(*VERSION_FIELDS, *USER_ORDER), F.struct(*order)).alias("d"))
                   .select(F.col("email").alias("doc_id"), "email", "d.*"))
        write_batch_partition(winners, batch_id, deltas_path)
        rejects = batch.where(~F.coalesce(has_email(), F.lit(False))).select(
            "partition", "offset", "position", "broker_time", "first_name", "last_name", "phone")
        write_batch_partition(rejects, batch_id, rejects_path)
        batch.unpersist()

    writer = users.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, trigger).start(), trigger)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Users without email that :func:`profile_upsert` set aside, each once."""
    rejects = read_batches(spark, rejects_path,
                           "partition int, offset bigint, position int, broker_time timestamp, "
                           "first_name string, last_name string, phone string, batch_id bigint")
    return rejects.drop("batch_id").dropDuplicates([*RECORD, "position"])


def tail_from(envelopes: DataFrame, start_offsets: DataFrame, checkpoint: str, out_path: str,
              trigger: str | None = None) -> StreamingQuery:
    """Every record at or after its partition's recorded start offset, unparsed.

    ``start_offsets`` has one row per partition (partition, offset); a
    partition without one is read from 0.
    """
    starts = bounded_broadcast(start_offsets.select("partition", F.col("offset").alias("_start")))
    start = F.coalesce(F.col("_start"), F.lit(0).cast("long"))
    tail = (envelopes.join(starts, "partition", "left").where(F.col("offset") >= start)
            .select("partition", "offset", start.alias("start_offset"), "key", "value", "timestamp")
            .dropDuplicates(RECORD))
    writer = (tail.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return finish(with_trigger(writer, trigger).start(), trigger)
