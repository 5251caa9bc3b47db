"""Sessionization of click events and the reports built on sessions.

A session is a user's run of events in which each event follows the previous
one by less than the gap (30 minutes); the first event at least a gap after
its predecessor starts a new session.

Plan. Events are cut into gap-wide time buckets per user. Inside one bucket
every event follows its predecessor by less than a gap, so only the earliest
event of a bucket can start a session, and it does exactly when the previous
non-empty bucket's last event lies at least a gap before it. All session
logic therefore runs on one aggregated row per (user, bucket): a window over
those rows finds starts and carries the current session start forward, and
per-bucket partial aggregates roll up into per-session totals. Raw events are
only ever hash-aggregated, so a user who sends a third of all events costs
one row per bucket, never one giant task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.urls import page_path
from clickflow.operators.ordered import time_bucket, with_previous

GAP_US = 30 * 60 * 1_000_000
MINUTE_US = 60 * 1_000_000


def _eligible(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def _event_key():
    return F.struct("timestamp", "partition", "offset")


def _action(name: str):
    return F.coalesce(F.col("action") == name, F.lit(False))


def session_buckets(events: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """One row per (user_id, bucket) with its session_start and partial totals.

    ``events`` are distinct records with user_id, timestamp, partition,
    offset, page_url and action.
    """
    key = _event_key()
    per_bucket = (_eligible(events)
                  .groupBy("user_id", time_bucket(F.col("timestamp"), gap_us).alias("bucket"))
                  .agg(F.min("timestamp").alias("first_ts"),
                       F.max("timestamp").alias("last_ts"),
                       F.count(F.lit(1)).alias("events"),
                       F.count(F.when(_action("click"), 1)).alias("clicks"),
                       F.min_by("page_url", key).alias("first_page"),
                       F.min(key).alias("first_key"),
                       F.min(F.when(_action("add_to_cart"), key)).alias("first_cart"),
                       F.max(F.when(_action("purchase"), key)).alias("last_purchase")))
    w = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_ts").over(w)
    starts = per_bucket.withColumn(
        "is_start",
        prev_last.isNull()
        | ((F.unix_micros("first_ts") - F.unix_micros(prev_last)) >= gap_us))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn(
        "session_start",
        F.last(F.when(F.col("is_start"), F.col("first_ts")), ignorenulls=True).over(running))


def sessions(events: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """Per-session summary.

    Columns: user_id, session_start, session_end (last event + gap), events,
    clicks, distinct_pages, landing_page, has_purchase, is_cart_session,
    abandoned.
    """
    buckets = session_buckets(events, gap_us)
    totals = (buckets.groupBy("user_id", "session_start")
              .agg(F.max("last_ts").alias("last_ts"),
                   F.sum("events").alias("events"),
                   F.sum("clicks").alias("clicks"),
                   F.min_by("first_page", "first_key").alias("landing_page"),
                   F.min("first_cart").alias("first_cart"),
                   F.max("last_purchase").alias("last_purchase")))
    bucket_session = buckets.select("user_id", "bucket", "session_start")
    pages = (_eligible(events).where(F.col("page_url").isNotNull())
             .select("user_id", time_bucket(F.col("timestamp"), gap_us).alias("bucket"),
                     "page_url")
             .distinct()
             .join(bucket_session, ["user_id", "bucket"])
             .groupBy("user_id", "session_start")
             .agg(F.count_distinct("page_url").alias("distinct_pages")))
    return (totals.join(pages, ["user_id", "session_start"], "left")
            .select("user_id", "session_start",
                    F.timestamp_micros(F.unix_micros("last_ts") + F.lit(gap_us)).alias("session_end"),
                    "events", "clicks",
                    F.coalesce("distinct_pages", F.lit(0)).alias("distinct_pages"),
                    "landing_page",
                    F.col("last_purchase").isNotNull().alias("has_purchase"),
                    F.col("first_cart").isNotNull().alias("is_cart_session"),
                    (F.col("first_cart").isNotNull()
                     & (F.col("last_purchase").isNull()
                        | (F.col("last_purchase") < F.col("first_cart")))).alias("abandoned")))


def user_sessions(events: DataFrame) -> DataFrame:
    return sessions(events).select("user_id", "session_start", "session_end", "events",
                                   "clicks", "distinct_pages", "landing_page")


def landing_page_bounce_rate(sessions_df: DataFrame) -> DataFrame:
    return (sessions_df.groupBy(page_path(F.col("landing_page")).alias("landing_path"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("events") == 1, 1)).alias("bounces"))
            .select("landing_path", "sessions", "bounces",
                    (F.col("bounces") / F.col("sessions")).alias("bounce_rate")))


def session_conversion_daily(sessions_df: DataFrame) -> DataFrame:
    return (sessions_df.groupBy(F.to_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("has_purchase"), 1)).alias("converted"))
            .select("session_date", "sessions", "converted",
                    (F.col("converted") / F.col("sessions")).alias("conversion")))


def cart_abandonment_daily(sessions_df: DataFrame) -> DataFrame:
    return (sessions_df.where(F.col("is_cart_session"))
            .groupBy(F.to_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("cart_sessions"),
                 F.count(F.when(F.col("abandoned"), 1)).alias("abandoned"))
            .select("session_date", "cart_sessions", "abandoned",
                    (F.col("abandoned") / F.col("cart_sessions")).alias("abandonment")))


def plan_engagement_daily(events: DataFrame, sessions_df: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Events and sessions per active user by plan and day.

    Events are reduced to (day, user) counts before meeting the user
    dimension, so the join input is small and balanced.
    """
    daily = (_eligible(events)
             .groupBy(F.to_date("timestamp").alias("event_date"), "user_id")
             .agg(F.count(F.lit(1)).alias("events")))
    started = (sessions_df.groupBy(F.to_date("session_start").alias("event_date"), "user_id")
               .agg(F.count(F.lit(1)).alias("sessions")))
    plans = users.select(F.col("user_id").alias("_uid"), "plan")
    joined = daily.join(started, ["event_date", "user_id"], "left")
    joined = joined.join(plans, joined.user_id == plans._uid, "left")
    return (joined.groupBy("event_date", "plan")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.sum("events").alias("events"),
                 F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"))
            .select("event_date", "plan", "active_users", "events", "sessions",
                    (F.col("events") / F.col("active_users")).alias("events_per_user"),
                    (F.col("sessions") / F.col("active_users")).alias("sessions_per_user")))


def page_transitions(events: DataFrame, gap_us: int = GAP_US,
                     sub_bucket_us: int = MINUTE_US) -> DataFrame:
    """Moves from one page path to the next inside sessions.

    Events without a page_url are dropped after sessions are fixed, then
    consecutive remaining events of a user form a pair when both lie in the
    same session. Pairs inside one sub-bucket (a minute) always share a
    session; pairs that cross sub-buckets are checked against the session of
    each side's gap bucket.
    """
    buckets = session_buckets(events, gap_us).select("user_id", "bucket", "session_start")
    paged = (_eligible(events).where(F.col("page_url").isNotNull())
             .select("user_id", "timestamp", "partition", "offset",
                     page_path(F.col("page_url")).alias("page_path")))
    pairs = with_previous(paged, ["user_id"], ["timestamp", "partition", "offset"],
                          time_bucket(F.col("timestamp"), sub_bucket_us),
                          ["page_path", "timestamp"]).where(F.col("has_prev"))
    inside = pairs.where(~F.col("first_in_bucket")).select(
        F.col("prev_page_path").alias("from_path"), F.col("page_path").alias("to_path"))
    cur_b = buckets.select("user_id", F.col("bucket").alias("cur_b"),
                           F.col("session_start").alias("cur_s"))
    prev_b = buckets.select("user_id", F.col("bucket").alias("prev_b"),
                            F.col("session_start").alias("prev_s"))
    crossing = (pairs.where(F.col("first_in_bucket"))
                .withColumn("cur_b", time_bucket(F.col("timestamp"), gap_us))
                .withColumn("prev_b", time_bucket(F.col("prev_timestamp"), gap_us))
                .join(cur_b, ["user_id", "cur_b"])
                .join(prev_b, ["user_id", "prev_b"])
                .where(F.col("cur_s") == F.col("prev_s"))
                .select(F.col("prev_page_path").alias("from_path"),
                        F.col("page_path").alias("to_path")))
    return (inside.unionByName(crossing)
            .groupBy("from_path", "to_path")
            .agg(F.count(F.lit(1)).alias("transitions")))


def concurrent_peak_hourly(sessions_df: DataFrame) -> DataFrame:
    """The most sessions open at the same moment of every hour, and the first such moment.

    A session is open from its start up to, not including, its end. Hours in
    which none is open have no row. The number open is a running sum of starts
    and ends, taken over hours, over the seconds of an hour and over the
    moments of a second, so no task sorts more than one of these.
    """
    changes = (sessions_df.select(F.explode(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("c.at").agg(F.sum("c.change").alias("change")))
    hour, second = F.date_trunc("hour", "at"), F.date_trunc("second", "at")
    hours = changes.groupBy(hour.alias("hour_start")).agg(F.sum("change").alias("change"))
    in_order = Window.orderBy("hour_start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (hours.withColumn("after", F.sum("change").over(so_far))
             .withColumn("before", F.col("after") - F.col("change"))
             .withColumn("next", F.lead("hour_start").over(in_order)))
    # Sessions can stay open through hours in which none starts or ends.
    quiet = (hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour_start") + F.expr("interval 1 hour")))
             .select(F.explode(F.expr("sequence(hour_start + interval 1 hour, next - interval 1 hour, "
                                      "interval 1 hour)")).alias("hour_start"),
                     F.col("after").alias("open")).withColumn("at", F.col("hour_start")))
    moments = (changes.unionByName(hours.select(F.col("hour_start").alias("at"), F.lit(0).alias("change")))
               .groupBy("at").agg(F.sum("change").alias("change"))
               .withColumns({"hour_start": hour, "second": second}))
    earlier = Window.partitionBy("hour_start").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (moments.groupBy("hour_start", "second").agg(F.sum("change").alias("change"))
               .select("hour_start", "second", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("earlier")))
    inside = (Window.partitionBy("hour_start", "second").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    busy = (moments.withColumn("inside", F.sum("change").over(inside))
            .join(seconds, ["hour_start", "second"]).join(hours.select("hour_start", "before"), "hour_start")
            .select("hour_start", (F.col("before") + F.col("earlier") + F.col("inside")).alias("open"), "at"))
    return (busy.unionByName(quiet).groupBy("hour_start")
            .agg(F.max("open").alias("peak"),
                 F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))
            .where(F.col("peak") > 0))
