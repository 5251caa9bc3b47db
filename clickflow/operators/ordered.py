"""Order-dependent steps that stay balanced when one key dominates.

A window partitioned by a single key sends all of that key's rows to one
task, which fails when one user or email holds a large share of the data.
These helpers split each key's ordered sequence into buckets of a monotone
bucket column (a time bucket), run the window inside each (key, bucket), and
stitch bucket boundaries through a per-bucket summary that has one row per
(key, bucket), so no task ever holds one key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import stage


def time_bucket(ts: Column, width_us: int) -> Column:
    """Index of the ``width_us``-microsecond bucket holding ``ts``, as a long."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  bucket: Column, carry: Sequence[str]) -> DataFrame:
    """Attach the previous row's ``carry`` columns within each key, in ``order``.

    ``bucket`` must never decrease along ``order``. Adds ``prev_<c>`` for each
    carried column, ``has_prev`` and ``first_in_bucket`` (the previous row,
    if any, lies in an earlier bucket).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inner = staged.select(
        "*", F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])

    last = (staged.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    boundary = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_prev_last"))

    firsts = (inner.where(F.col("_rn") == 1).drop(*[f"prev_{c}" for c in carry])
              .join(boundary, keys + ["_bucket"], "left")
              .select(*[F.col(c) for c in staged.columns],
                      *[F.col(f"_prev_last.{c}").alias(f"prev_{c}") for c in carry],
                      F.col("_prev_last").isNotNull().alias("has_prev"),
                      F.lit(True).alias("first_in_bucket")))
    rest = inner.where(F.col("_rn") > 1).select(
        *[F.col(c) for c in staged.columns],
        *[F.col(f"prev_{c}") for c in carry],
        F.lit(True).alias("has_prev"), F.lit(False).alias("first_in_bucket"))
    return firsts.unionByName(rest).drop("_bucket")


def numbered(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` with the position of each row in ``order``, from 0 without gaps.

    Rows are dealt out in ranges of the order and written with a number inside
    their range; the sizes of the ranges before, one number per partition,
    complete it. Rows equal in ``order`` are numbered in any order.
    """
    written = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_number", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_number", 33).cast("int")
    before, total = [], 0
    for row in written.groupBy(part.alias("part")).count().orderBy("part").collect():
        before.append((row["part"], total))
        total += row["count"]
    if not before:
        return written.withColumn(name, F.col("_number")).drop("_number")
    offsets = df.sparkSession.createDataFrame(before, "_part int, _before long")
    return (written.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_number").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_before", "_number"))


def with_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                value: Column, name: str) -> DataFrame:
    """Attach the latest non-null ``value`` seen so far within each key, in ``order``.

    The row's own value counts. ``bucket`` must never decrease along ``order``.
    This is an as-of join of rows with earlier rows of the same key: values of
    the same bucket are found there, older ones come from one row per bucket.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.groupBy(*keys, "_bucket").agg(F.max_by("_value", place).alias("_last"))
               .select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_earlier")))
    return (rows.withColumn("_latest", F.last("_value", ignorenulls=True).over(inside))
            .join(earlier, [*keys, "_bucket"])
            .withColumn(name, F.coalesce("_latest", "_earlier"))
            .drop("_bucket", "_value", "_latest", "_earlier"))


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                       value: Column, name: str) -> DataFrame:
    """Attach the sum of ``value`` up to and including each row within its key, in ``order``.

    ``bucket`` must never decrease along ``order``. Sums run inside each
    (key, bucket) and start from those of the buckets before, one row each.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
               .select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier")))
    return (rows.withColumn("_inside", F.sum("_value").over(inside))
            .join(earlier, [*keys, "_bucket"])
            .withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_bucket", "_value", "_inside", "_earlier"))
