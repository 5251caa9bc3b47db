"""Reports over typed click events.

Inputs are DataFrames from :func:`clickflow.functions.clicks.parse_clicks` or
``click_events``. Every report is a declarative plan: filters and projections
reach the Parquet scan, aggregations are partial (map-side) before their
shuffle, and joins to the site-user dimension happen after the clicks are
pre-aggregated, so a hot user becomes one row per group instead of a skewed
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.urls import (
    normalized_search_term, page_path, product_slug, raw_search_term, site_section,
)

CLICK = "click"
VIEW = "view"
MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def is_action(name: str):
    """Exact, case-sensitive action test; null actions never match."""
    return F.coalesce(F.col("action") == F.lit(name), F.lit(False))


def click_counts(events: DataFrame) -> DataFrame:
    """Clicks per user; a null user_id is its own group, non-clickers absent."""
    return (events.where(F.col("action") == CLICK)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_clicks")))


def user_first_last_seen(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_action(CLICK), 1)).alias("clicks")))


def click_window_counts(events: DataFrame) -> DataFrame:
    """Clicks per user in one-minute tumbling windows aligned to UTC minutes."""
    start = F.date_trunc("minute", F.col("timestamp"))
    return (events.where((F.col("action") == CLICK) & F.col("timestamp").isNotNull())
            .groupBy(start.alias("window_start"), F.col("user_id"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                    "user_id", "clicks"))


def click_rate_anomalies(window_counts: DataFrame, threshold: int = 20) -> DataFrame:
    """User-minutes with at least ``threshold`` clicks."""
    return (window_counts
            .where(F.col("user_id").isNotNull() & (F.col("clicks") >= threshold))
            .select("user_id", "window_start", "clicks"))


def sliding_page_views(events: DataFrame, size: str = "10 minutes",
                       slide: str = "5 minutes") -> DataFrame:
    views = events.where((F.col("action") == VIEW) & F.col("timestamp").isNotNull()
                         & F.col("page_url").isNotNull())
    w = F.window("timestamp", size, slide)
    return (views.groupBy(w.alias("w"), page_path(F.col("page_url")).alias("page_path"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "page_path", "views"))


def action_funnel_daily(events: DataFrame) -> DataFrame:
    """Distinct users per day who viewed, clicked, added to cart and bought.

    Reduced to one row per (day, user) first, so every count is a plain sum
    and a hot user costs one row per day.
    """
    per_user = (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy(F.to_date("timestamp").alias("event_date"), "user_id")
                .agg(*[F.max(is_action(a).cast("int")).alias(a)
                       for a in ("view", "click", "add_to_cart", "purchase")]))
    return (per_user.groupBy("event_date")
            .agg(F.sum("view").cast("long").alias("viewers"),
                 F.sum("click").cast("long").alias("clickers"),
                 F.sum("add_to_cart").cast("long").alias("carters"),
                 F.sum("purchase").cast("long").alias("buyers")))


def page_top_k_hourly(events: DataFrame, k: int = 10) -> DataFrame:
    counts = (events.where((F.col("action") == CLICK) & F.col("timestamp").isNotNull()
                           & F.col("page_url").isNotNull())
              .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"),
                       page_path(F.col("page_url")).alias("page_path"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("hour_start").orderBy(F.desc("clicks"), F.asc("page_path"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("hour_start", "rank", "page_path", "clicks"))


def daily_active_users(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("event_date"))
            .agg(F.count_distinct("user_id").alias("active_users")))


def daily_active_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count; relative standard deviation ``rsd``."""
    return (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users")))


def _valid_views(events: DataFrame) -> DataFrame:
    return events.where((F.col("action") == VIEW) & F.col("page_url").isNotNull()
                        & (F.col("duration_ms") >= 0))


def page_dwell_stats(events: DataFrame) -> DataFrame:
    return (_valid_views(events)
            .groupBy(page_path(F.col("page_url")).alias("page_path"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum("duration_ms").alias("total_ms"),
                 F.min("duration_ms").alias("min_ms"),
                 F.max("duration_ms").alias("max_ms"))
            .select("page_path", "views", "total_ms",
                    (F.col("total_ms") / F.col("views")).alias("avg_ms"),
                    "min_ms", "max_ms"))


def page_duration_quantiles_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-section view-duration quantiles from Spark's mergeable quantile sketch.

    ``accuracy`` bounds the rank error at 1/accuracy of the section's views.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (_valid_views(events)
            .groupBy(site_section(F.col("page_url")).alias("section"))
            .agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
            .select("section", "views", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Counts by (date, hour, action) with hour, day and grand subtotals.

    ``level`` counts the rolled-up columns, so a null action at level 0 is
    told apart from a subtotal.
    """
    timed = events.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("event_date"),
        F.hour("timestamp").alias("hour"), "action")
    gid = F.grouping_id("event_date", "hour", "action")
    return (timed.rollup("event_date", "hour", "action")
            .agg(F.count(F.lit(1)).alias("events"), gid.alias("gid"))
            .select(F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
                    .when(F.col("gid") == 3, 2).otherwise(3).alias("level"),
                    "event_date", "hour", "action", "events"))


def search_terms_daily(events: DataFrame) -> DataFrame:
    searches = events.where(F.col("timestamp").isNotNull()
                            & F.col("page_url").startswith("/search?q="))
    terms = searches.select(
        F.to_date("timestamp").alias("event_date"),
        normalized_search_term(raw_search_term(F.col("page_url"))).alias("term"))
    return (terms.where(F.col("term").isNotNull() & (F.col("term") != ""))
            .groupBy("event_date", "term")
            .agg(F.count(F.lit(1)).alias("searches")))


def product_views_daily(events: DataFrame) -> DataFrame:
    products = events.where(F.col("timestamp").isNotNull()
                            & F.col("page_url").startswith("/product/"))
    return (products.groupBy(F.to_date("timestamp").alias("event_date"),
                             product_slug(F.col("page_url")).alias("product"))
            .agg(F.count(F.when(is_action(VIEW), 1)).alias("views"),
                 F.count(F.when(is_action(CLICK), 1)).alias("clicks"),
                 F.count(F.lit(1)).alias("events")))


def trending_products_hourly(events: DataFrame, top: int = 10) -> DataFrame:
    """In every hour, the products with most visitors above their average of the 24 hours before."""
    visits = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("page_url").startswith("/product/"))
    hours = (visits.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"),
                            product_slug(F.col("page_url")).alias("product"))
             .agg(F.count_distinct("user_id").alias("visitors")))
    day_before = (Window.partitionBy("product").orderBy((F.unix_seconds("hour_start") / 3600).cast("long"))
                  .rangeBetween(-24, -1))
    rise = 24 * F.col("visitors") - F.col("previous_visitors")  # times 24, so that it is exact
    ranked = Window.partitionBy("hour_start").orderBy(F.desc("rise"), "product")
    return (hours.withColumn("previous_visitors", F.coalesce(F.sum("visitors").over(day_before), F.lit(0)))
            .withColumn("rise", rise).where("rise > 0")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("hour_start", "rank", "product", "visitors", "previous_visitors"))


def _daily_user_counts(events: DataFrame, only_clicks: bool) -> DataFrame:
    rows = events.where(F.col("timestamp").isNotNull())
    if only_clicks:
        rows = rows.where(F.col("action") == CLICK)
    return (rows.groupBy(F.to_date("timestamp").alias("event_date"), "user_id")
            .agg(F.count(F.lit(1)).alias("n")))


def clicks_by_country_plan_daily(events: DataFrame, users: DataFrame) -> DataFrame:
    """Daily clicks by the clicking user's country and plan.

    Clicks are first reduced to (day, user) counts; only that reduced table
    meets the user dimension, and the planner picks broadcast or sort-merge
    from its measured size.
    """
    per_user = _daily_user_counts(events, only_clicks=True)
    dim = users.select(F.col("user_id").alias("_uid"), "country", "plan")
    joined = per_user.join(dim, per_user.user_id == dim._uid, "left")
    return (joined.groupBy("event_date", "country", "plan")
            .agg(F.sum("n").alias("clicks"), F.count("user_id").alias("users")))


def bot_traffic_share_daily(events: DataFrame, users: DataFrame) -> DataFrame:
    per_user = _daily_user_counts(events, only_clicks=False)
    dim = users.select(F.col("user_id").alias("_uid"), "is_bot")
    joined = per_user.join(dim, per_user.user_id == dim._uid, "left")
    return (joined.groupBy("event_date")
            .agg(F.sum("n").alias("records"),
                 F.sum(F.when(F.col("is_bot"), F.col("n")).otherwise(0)).alias("bot_records"))
            .select("event_date", "records", "bot_records",
                    (F.col("bot_records") / F.col("records")).alias("bot_share")))


def event_lateness_profile(events: DataFrame) -> DataFrame:
    """Lag of event time behind broker time per partition and broker hour."""
    lag = (F.unix_micros("broker_time") - F.unix_micros("timestamp")).alias("lag_us")
    staged = events.select("partition", F.date_trunc("hour", "broker_time").alias("hour"),
                           F.col("timestamp").isNull().alias("no_time"), lag)
    return (staged.groupBy("partition", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("no_time"), 1)).alias("no_time"),
                 F.count(F.when(F.col("lag_us") > MINUTE_US, 1)).alias("late_1m"),
                 F.count(F.when(F.col("lag_us") > HOUR_US, 1)).alias("late_1h"),
                 F.count(F.when(F.col("lag_us") > DAY_US, 1)).alias("late_1d"),
                 F.count(F.when(F.col("lag_us") < 0, 1)).alias("early"),
                 F.max("lag_us").alias("max_lag_us"))
            .select("partition", "hour", "records", "no_time", "late_1m", "late_1h",
                    "late_1d", "early",
                    F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_s")))


DEDUPED_COLUMNS = ("partition", "offset", "event_id", "user_id", "timestamp", "page_url", "action",
                   "duration_ms")


def dedupe_by_event_id(events: DataFrame, columns=DEDUPED_COLUMNS) -> DataFrame:
    """Keep the earliest record per event_id by (broker time, partition, offset).

    One grouped ``min_by`` handles everything: records with an event_id are
    grouped by it, records without one by their own (partition, offset), so
    they are kept once each and whole-row copies collapse. The aggregate is
    partial, so copies meet before the shuffle, and the payloads are parsed
    once.
    """
    no_id = F.col("event_id").isNull()
    key = F.struct(F.col("event_id").alias("e"),
                   F.when(no_id, F.col("partition")).alias("p"),
                   F.when(no_id, F.col("offset")).alias("o"))
    order = F.struct("broker_time", "partition", "offset")
    return (events.groupBy(key.alias("_k"))
            .agg(F.min_by(F.struct(*columns), order).alias("r"))
            .select("r.*"))
