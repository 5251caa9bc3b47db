"""Reports on what users do over several visits: who sent buyers, who returns, who buys in the end.

Events are rows with user_id, timestamp (event time) and action. Only event
time counts, so late arrival changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.urls import url_site
from clickflow.operators.clicks import DAY_US, HOUR_US, is_action
from clickflow.operators.ordered import numbered, time_bucket, with_latest
from clickflow.session import stage


def _known(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def purchase_attribution(events: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """The outside site that last sent each purchase's buyer to the shop.

    A visit is an event other than a purchase whose ``referrer`` names a site.
    A purchase is credited to its user's latest visit at or before it; of
    visits at the same time, to the one with the highest (partition, offset).
    """
    purchase = is_action("purchase")
    visit = F.when(~purchase, url_site(F.col("referrer")))
    steps = (_known(events)
             .select("partition", "offset", "user_id", "timestamp", purchase.alias("purchase"),
                     visit.alias("source"))
             .where(F.col("purchase") | F.col("source").isNotNull()))
    came_from = F.when(F.col("source").isNotNull(), F.struct("source", "timestamp"))
    # At equal times a visit sorts before a purchase, which then sees it.
    credited = with_latest(steps, ["user_id"], ["timestamp", "purchase", "partition", "offset"],
                           time_bucket(F.col("timestamp"), window_us), came_from, "visit")
    return credited.where("purchase").select(
        "partition", "offset", "user_id", F.col("timestamp").alias("purchase_time"),
        F.col("visit.source").alias("source"), F.col("visit.timestamp").alias("visit_time"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day.

    A user is one row of distinct days, so repeated records change nothing.
    """
    days = (_known(events).groupBy("user_id")
            .agg(F.sort_array(F.collect_set(F.to_date("timestamp"))).alias("days")))
    active = (days.select(F.col("days")[0].alias("cohort_date"), F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_date"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_date", "day_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def ordered_funnel(events: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Users per day who viewed, then filled the cart, then bought, all within 24 hours.

    Each step must be later than the one before. Any view of the day may start
    the funnel; the steps after it may fall on the next day.
    """
    # At equal times later steps sort first, so they see only what came strictly before.
    step = F.when(is_action("purchase"), 0).when(is_action("add_to_cart"), 1).when(is_action("view"), 2)
    steps = (_known(events).select("user_id", "timestamp", step.alias("step"))
             .where(F.col("step").isNotNull()))
    order, bucket = ["timestamp", "step"], time_bucket(F.col("timestamp"), window_us)
    carts = with_latest(steps.where("step > 0"), ["user_id"], order, bucket,
                        F.when(F.col("step") == 2, F.col("timestamp")), "view").where("step = 1")
    purchases = with_latest(
        steps.where("step = 0").withColumn("view", F.lit(None).cast("timestamp")).unionByName(carts),
        ["user_id"], order, bucket,
        F.when(F.col("step") == 1, F.struct("timestamp", "view")), "cart").where("step = 0")
    reached = (carts.select("user_id", "timestamp", "step", "view", F.col("timestamp").alias("carted"))
               .unionByName(purchases.where(F.col("cart").isNotNull()).select(
                   "user_id", "timestamp", "step", F.col("cart.view").alias("view"),
                   F.col("cart.timestamp").alias("carted"))))
    in_time = F.unix_micros("timestamp") - F.unix_micros("view") <= DAY_US
    same_day = (reached.where(in_time)
                .select("user_id", F.to_date("view").alias("view_date"), "step"))
    # A cart filled today may also follow yesterday's last view. The earliest such step decides.
    views = (steps.where("step = 2").groupBy("user_id", F.to_date("timestamp").alias("view_date"))
             .agg(F.max("timestamp").alias("view")))
    next_day = (reached.where(F.to_date("carted") == F.to_date("timestamp"))
                .groupBy("user_id", F.date_sub(F.to_date("timestamp"), 1).alias("view_date"), "step")
                .agg(F.min("timestamp").alias("timestamp"))
                .join(views, ["user_id", "view_date"]).where(in_time)
                .select("user_id", "view_date", "step"))
    users = (views.select("user_id", "view_date", F.lit(2).alias("step"))
             .unionByName(same_day).unionByName(next_day)
             .groupBy("user_id", "view_date").agg(F.min("step").alias("step")))
    return (users.groupBy("view_date")
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("step") < 2).alias("carters"),
                 F.count_if(F.col("step") < 1).alias("buyers"))
            .withColumn("conversion", F.col("buyers") / F.col("viewers")))


def loyalty_scores(events: DataFrame) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently and how often they bought.

    A score is the fifth of all buyers into which the share of those with an
    earlier last purchase, or with fewer purchases, falls. Equal buyers have
    equal scores.
    """
    buyers = stage(_known(events).where(is_action("purchase")).groupBy("user_id")
                   .agg(F.max("timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("purchases")),
                   "buyers")
    total = max(buyers.count(), 1)

    def scores(value: str, name: str) -> DataFrame:
        below = numbered(buyers.select(value), [value]).groupBy(value).agg(F.min("position").alias("below"))
        return below.select(value, F.expr(f"int(1 + 5 * below div {total})").alias(name))

    return (buyers.join(scores("last_purchase", "recency_score"), "last_purchase")
            .join(scores("purchases", "frequency_score"), "purchases")
            .select("user_id", "last_purchase", "purchases", "recency_score", "frequency_score"))
