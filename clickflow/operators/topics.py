"""Topic layout, consumer offsets and lag.

Record copies share (topic, partition, offset), so every count here is over
distinct identities. Range questions ("how many offsets lie in [s, e)",
"what was the last offset before time t") are answered without range joins:
records are summarised per fixed block of offsets or per broker minute, a
prefix over those summaries is a window over one row per block or minute,
and only the one block or second an endpoint falls in is looked at in
detail. No task ever holds a whole partition's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.decode import value_length
from clickflow.operators.ordered import time_bucket, with_previous, with_running_total

OFFSET_BLOCK = 1024
MINUTE_US = 60 * 1_000_000
SECOND_US = 1_000_000


def topic_records(*topics: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) records with broker time and size."""
    frames = [t.select("topic", "partition", "offset", "timestamp",
                       value_length(F.col("value")).alias("bytes")) for t in topics]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.dropDuplicates(["topic", "partition", "offset"])


def partition_stats(records: DataFrame) -> DataFrame:
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.sum("bytes").alias("bytes"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time")))


def throughput_per_minute(records: DataFrame) -> DataFrame:
    return (records.groupBy("topic", "partition",
                            F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("bytes").alias("bytes"),
                 F.max("bytes").alias("max_bytes")))


def group_ranges(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Per partition, [smallest, largest) next_offset the group committed."""
    return (commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
            .groupBy("partition")
            .agg(F.min("next_offset").alias("start"), F.max("next_offset").alias("end")))


def read_offset_ranges(envelopes: DataFrame, ranges: DataFrame,
                       max_pushdown_partitions: int = 4096) -> DataFrame:
    """Records inside half-open per-partition ranges, one row per record.

    The range table has one row per topic partition, so its size is bounded
    by the partition count. Up to ``max_pushdown_partitions`` ranges are
    turned into plain predicates that reach the Parquet scan and prune row
    groups; the broadcast join then keeps exactly the rows inside.
    """
    from clickflow.sources.topics import bounded_broadcast, offset_range_filter
    bounded = ranges.limit(max_pushdown_partitions + 1).collect()
    rows = envelopes
    if len(bounded) <= max_pushdown_partitions:
        rows = rows.where(offset_range_filter(
            [(r["partition"], r["start"], r["end"]) for r in bounded]))
    inside = rows.join(bounded_broadcast(ranges), "partition").where(
        (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
    return (inside.select("partition", "offset", "key", "value", "timestamp")
            .dropDuplicates(["partition", "offset"]))


def partition_ends(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    order = F.struct("committed_at", "commit_id")
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by("next_offset", order).alias("committed")))


def backlog(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Unread range per (group, topic, partition) for topics the group commits to."""
    group_topics = commits.select("group_id", "topic").distinct()
    ends = partition_ends(records)
    return (group_topics.join(ends, "topic")
            .join(latest_commits(commits), ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition",
                    F.coalesce("committed", F.lit(0)).cast("long").alias("committed"),
                    "end_offset",
                    (F.col("end_offset") - F.coalesce("committed", F.lit(0))).alias("backlog")))


def _with_previous_commit(commits: DataFrame) -> DataFrame:
    return (with_previous(commits, ["group_id", "topic", "partition"], ["committed_at", "commit_id"],
                          time_bucket(F.col("committed_at"), 60 * MINUTE_US), ["next_offset"])
            .withColumnRenamed("prev_next_offset", "previous_offset"))


def rewinds(commits: DataFrame) -> DataFrame:
    prev = _with_previous_commit(commits)
    return (prev.where(F.col("next_offset") < F.col("previous_offset"))
            .select("commit_id", "group_id", "topic", "partition", "committed_at",
                    "previous_offset", "next_offset",
                    (F.col("previous_offset") - F.col("next_offset")).alias("rewound")))


def offsets_below(records: DataFrame, points: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """For each point (id, topic, partition, x): distinct offsets of that
    topic partition below x, as ``rank``.

    Offsets are grouped in blocks of ``block``; the count of whole blocks
    below x comes from a running sum over one row per block, and the block
    holding x contributes the size of its sorted offset list below x.
    """
    blocks = (records.groupBy("topic", "partition",
                              F.floor(F.col("offset") / block).cast("long").alias("block"))
              .agg(F.count(F.lit(1)).alias("n"), F.collect_list("offset").alias("offs")))
    pts = points.withColumn("block", F.floor(F.col("x") / block).cast("long"))
    marks = (blocks.select("topic", "partition", "block", F.lit(1).alias("kind"), "n",
                           F.lit(None).cast("long").alias("id"))
             .unionByName(pts.select("topic", "partition", "block", F.lit(0).alias("kind"),
                                     F.lit(0).cast("long").alias("n"), "id")))
    # Points count nothing themselves and sort before the records of their own block.
    before = (with_running_total(marks, ["topic", "partition"], ["block", "kind"],
                                 F.floor(F.col("block") / block), F.col("n"), "before")
              .where(F.col("kind") == 0).select("id", "before"))
    inside = (pts.join(blocks, ["topic", "partition", "block"], "left")
              .select("id", F.coalesce(F.expr("size(filter(offs, o -> o < x))"), F.lit(0))
                      .alias("inside")))
    return (points.join(before, "id").join(inside, "id")
            .select("id", (F.col("before") + F.col("inside")).cast("long").alias("rank")))


def commit_ranges(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Offset range [previous commit, this commit) of every commit and the
    number of distinct offsets in it."""
    prev = _with_previous_commit(commits).select(
        "commit_id", "group_id", "topic", "partition",
        F.coalesce("previous_offset", F.lit(0)).cast("long").alias("start_offset"),
        F.col("next_offset").alias("end_offset"))
    points = (prev.select((F.col("commit_id") * 2).alias("id"), "topic", "partition",
                          F.col("start_offset").alias("x"))
              .unionByName(prev.select((F.col("commit_id") * 2 + 1).alias("id"), "topic",
                                       "partition", F.col("end_offset").alias("x"))))
    ranks = offsets_below(records.select("topic", "partition", "offset"), points)
    bounds = (ranks.groupBy(F.floor(F.col("id") / 2).cast("long").alias("commit_id"))
              .agg(F.max(F.when(F.col("id") % 2 == 0, F.col("rank"))).alias("lo"),
                   F.max(F.when(F.col("id") % 2 == 1, F.col("rank"))).alias("hi")))
    return (prev.join(bounds, "commit_id")
            .select("commit_id", "group_id", "topic", "partition", "start_offset", "end_offset",
                    F.when(F.col("end_offset") > F.col("start_offset"),
                           F.col("hi") - F.col("lo")).otherwise(0).cast("long").alias("records"),
                    (F.col("end_offset") < F.col("start_offset")).alias("rewind")))


def repaired_click_counts(commits: DataFrame, clicks: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """How often each consumer group counted each user's clicks, and how often it should have.

    ``commits`` are those of the topic of ``clicks`` (partition, offset,
    user_id; no record twice). A group reads the offsets from its previous
    commit up to this one, so after a move backwards it reads some again. How
    often it read an offset is a running total over the ends of its ranges;
    ranges are never joined with the clicks inside them.
    """
    ranges = _with_previous_commit(commits).select(
        "group_id", "partition", F.coalesce("previous_offset", F.lit(0)).cast("long").alias("start"),
        F.col("next_offset").alias("end")).where(F.col("end") > F.col("start"))
    edges = (ranges.select("group_id", "partition", F.explode(F.array(
        F.struct(F.col("start").alias("offset"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("offset"), F.lit(-1).alias("change")))).alias("edge"))
        .groupBy("group_id", "partition", "edge.offset").agg(F.sum("edge.change").alias("change")))
    groups = ranges.select("group_id", "partition").distinct()
    # At the same offset the edge sorts first: a range holds its start, not its end.
    points = (edges.withColumns({"user_id": F.lit(None).cast("int"), "click": F.lit(0)})
              .unionByName(clicks.select("partition", "offset", "user_id").join(groups, "partition")
                           .withColumns({"change": F.lit(0).cast("long"), "click": F.lit(1)})))
    reads = with_running_total(points, ["group_id", "partition"], ["offset", "click"],
                               F.floor(F.col("offset") / block), F.col("change"), "reads")
    return (reads.where("click = 1 and reads > 0").groupBy("group_id", "user_id")
            .agg(F.sum("reads").alias("counted"), F.count(F.lit(1)).alias("total_clicks"))
            .withColumn("excess", F.col("counted") - F.col("total_clicks")))


def last_offset_as_of(records: DataFrame, points: DataFrame) -> DataFrame:
    """For each point (id, topic, partition, t): the largest offset whose broker
    time is at or before t, or null.

    Minutes wholly before t come from a running maximum over one row per
    (partition, minute); the minute holding t is covered by per-second
    maxima of its earlier seconds plus the raw records of t's own second.
    """
    recs = records.select("topic", "partition", "offset", "timestamp",
                          time_bucket(F.col("timestamp"), MINUTE_US).alias("minute"),
                          time_bucket(F.col("timestamp"), SECOND_US).alias("second"))
    pts = points.select("id", "topic", "partition", "t",
                        time_bucket(F.col("t"), MINUTE_US).alias("minute"),
                        time_bucket(F.col("t"), SECOND_US).alias("second"))
    per_minute = recs.groupBy("topic", "partition", "minute").agg(F.max("offset").alias("m"))
    marks = (per_minute.select("topic", "partition", "minute", F.lit(1).alias("kind"), "m",
                               F.lit(None).cast("long").alias("id"))
             .unionByName(pts.select("topic", "partition", "minute", F.lit(0).alias("kind"),
                                     F.lit(None).cast("long").alias("m"), "id")))
    w = (Window.partitionBy("topic", "partition").orderBy("minute", "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier_minutes = (marks.withColumn("best", F.max("m").over(w))
                       .where(F.col("kind") == 0).select("id", F.col("best").alias("a")))
    per_second = recs.groupBy("topic", "partition", "minute", "second").agg(
        F.max("offset").alias("m"))
    earlier_seconds = (pts.alias("p").join(per_second.alias("s"),
                                           ["topic", "partition", "minute"])
                       .where(F.col("s.second") < F.col("p.second"))
                       .groupBy("id").agg(F.max("m").alias("b")))
    same_second = (pts.alias("p").join(recs.alias("r"), ["topic", "partition", "second"])
                   .where(F.col("r.timestamp") <= F.col("p.t"))
                   .groupBy("id").agg(F.max("offset").alias("c")))
    return (points.select("id")
            .join(earlier_minutes, "id", "left")
            .join(earlier_seconds, "id", "left")
            .join(same_second, "id", "left")
            .select("id", F.greatest("a", "b", "c").alias("last_offset")))


def lag_timeline(commits: DataFrame, records: DataFrame) -> DataFrame:
    points = commits.select(F.col("commit_id").alias("id"), "topic", "partition",
                            F.col("committed_at").alias("t"))
    last = last_offset_as_of(records, points)
    return (commits.join(last, commits.commit_id == last.id)
            .select("commit_id", "group_id", "topic", "partition", "committed_at", "next_offset",
                    F.coalesce(F.col("last_offset") + 1, F.lit(0)).cast("long").alias("end_offset"))
            .withColumn("lag", F.col("end_offset") - F.col("next_offset")))
