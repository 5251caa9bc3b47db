"""Products that share sessions: the "others also viewed" lists of a shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.urls import product_slug
from clickflow.operators.ordered import time_bucket
from clickflow.operators.sessions import GAP_US, session_buckets

# Products of a session that are paired in one place. A longer session is cut
# into blocks of about this size, and each pair of blocks is a place of its own.
BLOCK = 500


def session_products(events: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """Distinct (user_id, session_start, product) of all pages seen in a session."""
    sessions = session_buckets(events, gap_us).select("user_id", "bucket", "session_start")
    seen = (events.select("user_id", time_bucket(F.col("timestamp"), gap_us).alias("bucket"),
                          product_slug(F.col("page_url")).alias("product"))
            .where(F.col("product").isNotNull()).distinct())
    return seen.join(sessions, ["user_id", "bucket"]).select(
        "user_id", "session_start", "product").distinct()


def shared_sessions(products: DataFrame, block: int = BLOCK) -> DataFrame:
    """Number of sessions that hold both of two products, for each pair (product < other)."""
    session = ["user_id", "session_start"]
    blocks = products.groupBy(*session).agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = (products.join(blocks, session)
              .withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks"))))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = placed.select(*session, "product", F.col("own").alias("row"), every.alias("column"))
    right = placed.select(*session, F.col("product").alias("other"), F.col("own").alias("column"),
                          every.alias("row"))
    return (left.join(right, [*session, "row", "column"]).where(F.col("product") < F.col("other"))
            .groupBy("product", "other").agg(F.count(F.lit(1)).alias("sessions_both")))


def related_products(products: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``top`` products most similar to each product, by shared sessions.

    ``products`` are rows of :func:`session_products`. Similarity is the number
    of sessions with both products over that with at least one. All sessions
    and products count, however long or popular.
    """
    pairs = shared_sessions(products, block)
    both_ways = pairs.unionByName(pairs.select(
        F.col("other").alias("product"), F.col("product").alias("other"), "sessions_both"))
    sessions = products.groupBy("product").agg(F.count(F.lit(1)).alias("sessions"))
    either = F.col("sessions") + F.col("other_sessions") - F.col("sessions_both")
    nearest = Window.partitionBy("product").orderBy(F.desc("similarity"), "related_product")
    return (both_ways.join(sessions, "product")
            .join(sessions.withColumnsRenamed({"product": "other", "sessions": "other_sessions"}), "other")
            .select("product", F.col("other").alias("related_product"), "sessions_both",
                    (F.col("sessions_both") / either).alias("similarity"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top)
            .select("product", "rank", "related_product", "sessions_both", "similarity"))
