"""Bounded-memory summaries that merge across partitions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, column: str, tracked: int = 10_000,
                  report_share: float = 0.0075) -> DataFrame:
    """Items above ``report_share`` of all rows, from Spark's frequent-items sketch.

    Every task tracks at most ``tracked`` items, which keeps an estimate
    within about 3.5 / ``tracked`` of all rows. Null items are ignored.
    Returns (item, count_est).
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(ceil(1 / report_share)), F.lit(tracked))
    return (items.where(F.col(column).isNotNull())
            .agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
            .select("total", F.inline("top").alias("item", "count_est"))
            .where(F.col("count_est") > F.col("total") * report_share)
            .select(F.col("item").alias(column), "count_est"))
