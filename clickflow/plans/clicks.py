"""Batch jobs over the click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.clicks import click_events, parse_clicks
from clickflow.functions.urls import page_path
from clickflow.operators import clicks as ops
from clickflow.operators import journeys, quality, related, scoring, sessions, topics
from clickflow.operators.graph import connected_components, pagerank
from clickflow.operators.sketches import heavy_hitters
from clickflow.schemas import DECLARED_CLICK_FIELDS
from clickflow.functions.decode import value_text
from clickflow.session import prepare, run_dir, scratch_root, stage
from clickflow.sinks.tables import replace_table, write_table
from clickflow.sinks.topics import numbered_once, round_robin_messages, write_topic
from clickflow.sources.tables import CLICK_TOPIC, read_table, table_path
from clickflow.sources.topics import read_topic

EVENT_COLUMNS = ("user_id", "timestamp", "page_url", "action", "duration_ms")


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, table_path(root, "click_messages"))


def _events(spark: SparkSession, root: str, fields, keep=("partition", "offset")) -> DataFrame:
    return click_events(_clicks(spark, root), fields, keep)


def click_events_undeduped(spark: SparkSession, root: str, fields) -> DataFrame:
    """Parsed events without removing record copies, for distinct-count reports
    whose result copies cannot change; this saves a shuffle."""
    return parse_clicks(_clicks(spark, root), fields, keep=())


def click_counts_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Backfill: replay the whole click topic from the earliest offsets as one
    bounded batch, count click events per user and write the counts to
    ``out``, replacing an earlier backfill there."""
    counts = ops.click_counts(_events(spark, root, ("user_id", "action")))
    return replace_table(counts, out or run_dir(spark, "click-counts-backfill"))


TYPED_COLUMNS = ("partition", "offset", "broker_time") + EVENT_COLUMNS
QUARANTINE_COLUMNS = ("partition", "offset", "broker_time", "reason", "raw")


def click_events_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every click record decoded into typed rows beside partition, offset and
    broker time.

    One pass parses the payloads and classifies unreadable ones. The typed
    rows are written to ``<out>/events`` together with two audit columns
    (``reason``, and ``raw`` for unreadable records) that readers prune;
    unreadable records are also written to ``<out>/quarantine``. Returns the
    typed columns.
    """
    out = out or run_dir(spark, "click-events")
    parsed = parse_clicks(_clicks(spark, root), EVENT_COLUMNS,
                          keep=("partition", "offset", "broker_time", "value"),
                          with_validity=True)
    reason = quality.quarantine_reason(F.col("value"), F.col("valid_object"))
    classified = replace_table(parsed.select(
        *TYPED_COLUMNS, reason.alias("reason"),
        F.when(reason.isNotNull(), value_text(F.col("value"))).alias("raw"))
        .dropDuplicates(["partition", "offset"]), f"{out}/events")
    replace_table(classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                  f"{out}/quarantine")
    return classified.select(*TYPED_COLUMNS)


def click_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Click records whose payload is not a readable JSON object, with reason,
    written to their own table."""
    return replace_table(quality.click_quarantine(_clicks(spark, root)),
                         out or run_dir(spark, "click-quarantine"))


def click_events_deduped(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed click events with re-sent messages removed, one row per event_id,
    written to a table."""
    parsed = parse_clicks(_clicks(spark, root), EVENT_COLUMNS + ("event_id",),
                          keep=("partition", "offset", "broker_time"))
    return replace_table(ops.dedupe_by_event_id(parsed),
                         out or run_dir(spark, "click-events-deduped"))


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Click payloads published more than once and how far apart they landed."""
    return quality.duplicate_payloads(_clicks(spark, root))


def event_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How far event time trails broker time, per partition and broker hour."""
    return ops.event_lateness_profile(
        _events(spark, root, ("timestamp",), keep=("partition", "offset", "broker_time")))


def click_payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Schema drift: top-level fields of click payloads with their JSON types."""
    return quality.click_field_inventory(_clicks(spark, root), DECLARED_CLICK_FIELDS)


def click_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user in one-minute tumbling event-time windows, late events included."""
    return ops.click_window_counts(_events(spark, root, ("user_id", "timestamp", "action")))


def click_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Users clicking at machine rates: 20 or more clicks in one event-time minute."""
    return ops.click_rate_anomalies(ops.click_window_counts(
        _events(spark, root, ("user_id", "timestamp", "action"))))


def sliding_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views per path in ten-minute windows sliding every five minutes."""
    return ops.sliding_page_views(_events(spark, root, ("timestamp", "page_url", "action")))


def action_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per day who viewed, clicked, added to cart and purchased."""
    events = click_events_undeduped(spark, root, ("user_id", "timestamp", "action"))
    return ops.action_funnel_daily(events)


def page_top_k_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The ten most clicked page paths in every event-time hour."""
    return ops.page_top_k_hourly(_events(spark, root, ("timestamp", "page_url", "action")))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct active users per UTC day of event time."""
    return ops.daily_active_users(click_events_undeduped(spark, root, ("user_id", "timestamp")))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per day (HyperLogLog++)."""
    return ops.daily_active_users_approx(
        click_events_undeduped(spark, root, ("user_id", "timestamp")))


def page_dwell_stats(spark: SparkSession, root: str) -> DataFrame:
    """View duration per page path: count, total, mean, minimum, maximum."""
    return ops.page_dwell_stats(_events(spark, root, ("page_url", "action", "duration_ms")))


def page_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 view duration per site section."""
    return ops.page_duration_quantiles_approx(
        _events(spark, root, ("page_url", "action", "duration_ms")))


def click_events_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Event counts by date, hour and action with hour, day and grand subtotals."""
    return ops.hourly_rollup(_events(spark, root, ("timestamp", "action")))


def search_terms_daily(spark: SparkSession, root: str) -> DataFrame:
    """Site searches per normalised term and day."""
    return ops.search_terms_daily(_events(spark, root, ("timestamp", "page_url")))


def product_views_daily(spark: SparkSession, root: str) -> DataFrame:
    """Views, clicks and events per product page and day."""
    return ops.product_views_daily(_events(spark, root, ("timestamp", "page_url", "action")))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per user: first and last event time, events and clicks."""
    return ops.user_first_last_seen(_events(spark, root, ("user_id", "timestamp", "action")))


def clicks_by_country_plan_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks by the user's country and plan."""
    events = _events(spark, root, ("user_id", "timestamp", "action"))
    return ops.clicks_by_country_plan_daily(events, read_table(spark, root, "site_users"))


def bot_traffic_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's traffic from users labelled as bots."""
    events = _events(spark, root, ("user_id", "timestamp"))
    return ops.bot_traffic_share_daily(events, read_table(spark, root, "site_users"))


SESSION_FIELDS = ("user_id", "timestamp", "page_url", "action")


def _session_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, deduplicated events with a user and a time, staged once because
    session jobs read them several times."""
    events = _events(spark, root, SESSION_FIELDS).where(
        F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return stage(events, "session-events")


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions(_session_events(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with a 30-minute inactivity gap, one summary row each."""
    return sessions.user_sessions(_session_events(spark, root))


def landing_page_bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of single-event sessions per landing path."""
    return sessions.landing_page_bounce_rate(_sessions(spark, root))


def session_conversion_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions per day that contain a purchase."""
    return sessions.session_conversion_daily(_sessions(spark, root))


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Cart sessions per day with no purchase at or after the first add-to-cart."""
    return sessions.cart_abandonment_daily(_sessions(spark, root))


def plan_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and sessions per active user by plan and day."""
    events = _session_events(spark, root)
    return sessions.plan_engagement_daily(events, sessions.sessions(events),
                                          read_table(spark, root, "site_users"))


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Moves between consecutive page paths inside sessions."""
    return sessions.page_transitions(_session_events(spark, root))


def device_identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    """Identity groups: user ids linked through shared devices (connected components)."""
    scratch_root(spark)
    events = click_events_undeduped(spark, root, ("user_id", "device_id"))
    pairs = (events.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
             .select("user_id", "device_id").distinct())
    components = connected_components(pairs, "user_id", "device_id")
    devices = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("devices"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (components.join(devices, "user_id").join(sizes, "component")
            .select("user_id", F.col("component").alias("component_id"), "devices",
                    "component_size"))


def page_rank_transitions(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of page paths over the weighted session transition graph."""
    scratch_root(spark)
    edges = (sessions.page_transitions(_session_events(spark, root))
             .where(F.col("from_path") != F.col("to_path")))
    ranks = pagerank(edges, "from_path", "to_path", "transitions")
    return ranks.select(F.col("page").alias("page_path"), "rank")


def page_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Most clicked page paths from a bounded-memory summary."""
    clicks = (_events(spark, root, ("page_url", "action"))
              .where((F.col("action") == "click") & F.col("page_url").isNotNull())
              .select(page_path(F.col("page_url")).alias("page_path")))
    return heavy_hitters(clicks, "page_path").withColumnRenamed("count_est", "clicks_est")


def bot_account_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Bot likelihood of every active user, from a model trained on reviewed labels.

    The fitted model is saved under the checkpoint folder for scoring later
    batches.
    """
    scratch_root(spark)
    events = _events(spark, root, ("user_id", "action", "page_url", "duration_ms", "referrer",
                                   "user_agent"))
    features = scoring.user_features(events).checkpoint()
    model = scoring.train(features, read_table(spark, root, "site_users"))
    model.write().save(run_dir(spark, "bot-model"))
    return scoring.score(model, features)


CLEAN_TOPIC = "web_clicks_clean"


def click_events_republish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Republish readable click events to a clean topic.

    Events with a user, an event time and an action are written back as
    five-field JSON messages, unkeyed and round-robin over three partitions
    in broker-time order, so downstream consumers read only well-formed
    payloads. They are appended to the topic folder ``<out>/topic``. A later run
    with the same folder adds the events that are new, behind those published
    before; ``<out>/numbered`` records which were.
    """
    out = out or run_dir(spark, "clean-topic")
    events = _events(spark, root, EVENT_COLUMNS, keep=("partition", "offset", "broker_time"))
    clean = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("action").isNotNull())
    published = numbered_once(clean, ["partition", "offset"], ["broker_time", "partition", "offset"],
                              f"{out}/numbered")
    messages = round_robin_messages(published, EVENT_COLUMNS, CLEAN_TOPIC, 3, "broker_time")
    write_topic(messages, f"{out}/topic")
    return messages


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The outside site that last sent each buyer to the shop, one row per purchase."""
    parsed = parse_clicks(_clicks(spark, root), ("user_id", "timestamp", "action", "referrer", "event_id"),
                          keep=("partition", "offset", "broker_time"))
    columns = ("partition", "offset", "user_id", "timestamp", "action", "referrer")
    return journeys.purchase_attribution(stage(ops.dedupe_by_event_id(parsed, columns), "deduped-events"))


def buyer_loyalty_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently and how often they bought."""
    parsed = parse_clicks(_clicks(spark, root), ("user_id", "timestamp", "action", "event_id"),
                          keep=("partition", "offset", "broker_time"))
    return journeys.loyalty_scores(ops.dedupe_by_event_id(
        parsed, ("partition", "offset", "user_id", "timestamp", "action")))


def trending_products_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The ten products of every hour that draw most visitors beyond their recent average."""
    return ops.trending_products_hourly(
        click_events_undeduped(spark, root, ("user_id", "timestamp", "page_url")))


def click_counts_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Corrected click counts of consumers that read offsets again, written to a table."""
    clicks = _events(spark, root, ("user_id", "action")).where(F.col("action") == "click")
    commits = read_table(spark, root, "consumer_commits").where(F.col("topic") == CLICK_TOPIC)
    return write_table(topics.repaired_click_counts(commits, clicks), out or run_dir(spark, "click-repair"))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, how many are active again on each later day."""
    return journeys.retention_cohorts(click_events_undeduped(spark, root, ("user_id", "timestamp")))


def ordered_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Users per day who viewed, then filled the cart, then bought, within 24 hours."""
    events = click_events_undeduped(spark, root, ("user_id", "timestamp", "action"))
    return journeys.ordered_funnel(stage(events.where(
        F.col("action").isin("view", "add_to_cart", "purchase")), "funnel-events"))


def related_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ten products that most share each product's sessions, written to a table."""
    products = stage(related.session_products(_session_events(spark, root)), "session-products")
    return write_table(related.related_products(products), out or run_dir(spark, "related-products"))


def concurrent_sessions_peak(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions open at the same moment in every hour."""
    spans = sessions.sessions(_session_events(spark, root)).select("session_start", "session_end")
    return sessions.concurrent_peak_hourly(stage(spans, "session-spans"))
