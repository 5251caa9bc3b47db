"""Topic exports as batch or streaming DataFrames of envelopes.

A topic export has the columns Spark's message-topic source produces: key,
value, topic, partition, offset, timestamp (broker time) and timestampType.
The same record can appear twice as a whole row; such copies share
(topic, partition, offset), so deduplicating on that identity is exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import ENVELOPE

RECORD_ID = ("topic", "partition", "offset")


def read_topic(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Bounded read of a whole topic export, from its earliest offsets.

    Parsing payloads is the costliest step of most jobs and runs where the
    scan runs. An export with fewer splits than ``min_partitions`` (default:
    the session's parallelism), such as one file with one row group, is
    spread round-robin first so the parse uses every core; large exports
    already have many splits and are read as they are.
    """
    df = spark.read.parquet(path)
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    if splits < target:
        df = df.repartition(target)
    return df


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """Path form the file stream source accepts for ``path``.

    The file stream source watches a folder. An export that is a single file
    is matched through a glob whose last character is a one-letter class, so
    the source lists the parent folder and picks just that file.
    """
    if _is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Unbounded read of a topic export folder; new files become new records.

    ``max_files_per_trigger`` caps each micro-batch (rate limiting). A
    single-file export arrives as one split per batch, so it is spread over
    ``min_partitions`` (default: the session's parallelism) before parsing,
    the file-source counterpart of a topic source's ``minPartitions``.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single_file = not _is_directory(spark, path)
    stream = reader.parquet(stream_path(spark, path))
    if single_file or min_partitions:
        stream = stream.repartition(min_partitions or spark.sparkContext.defaultParallelism)
    return stream


def distinct_records(df: DataFrame, keys: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """One row per record identity; whole-row copies collapse to one.

    Call it after projecting to the narrow columns a job needs, so the
    shuffle that deduplicates carries typed fields instead of raw payloads.
    """
    return df.dropDuplicates(list(keys))


MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``
    rows; a larger table is left to the planner's ordinary join choice."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def offset_range_filter(ranges: Iterable[tuple[int, int, int]]) -> Column:
    """Predicate for half-open per-partition offset ranges [start, end).

    Written as plain comparisons so Parquet row-group statistics can prune.
    """
    cond = F.lit(False)
    for partition, start, end in ranges:
        cond = cond | ((F.col("partition") == partition)
                       & (F.col("offset") >= start) & (F.col("offset") < end))
    return cond


def records_from(envelopes: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Records at or after per-partition start offsets; a partition without a
    start offset is read from 0.

    Reading from recorded start offsets skips the backlog present when they
    were taken, which is what a reader starting at "latest" sees. The start
    table has one row per partition, so it is broadcast once its size is
    checked.
    """
    starts = bounded_broadcast(start_offsets.select("partition", F.col("offset").alias("_start")))
    return (envelopes.join(starts, "partition", "left")
            .where(F.col("offset") >= F.coalesce(F.col("_start"), F.lit(0)))
            .drop("_start"))


def end_offsets(envelopes: DataFrame) -> DataFrame:
    """Next offset per partition: where a reader starting now would begin."""
    return envelopes.groupBy("partition").agg((F.max("offset") + 1).alias("offset"))


def live_topic_options(servers: str, topic: str, starting: str = "latest",
                       ending: str | None = None, min_partitions: int | None = None,
                       max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of Spark's message-topic source for one subscribed topic.

    ``starting`` is "latest", "earliest" or a JSON map of per-partition
    offsets; ``ending`` bounds batch reads. ``min_partitions`` splits large
    partitions' offset ranges over more tasks; ``max_offsets_per_trigger``
    rate-limits micro-batches.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "true"}
    if ending is not None:
        opts["endingOffsets"] = ending
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def offset_ranges_json(topic: str, ranges: Iterable[tuple[int, int, int]]) -> tuple[str, str]:
    """startingOffsets / endingOffsets JSON for half-open per-partition ranges."""
    import json
    ranges = list(ranges)
    start = {topic: {str(p): s for p, s, _ in ranges}}
    end = {topic: {str(p): e for p, _, e in ranges}}
    return json.dumps(start), json.dumps(end)


def read_live_topic(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """Envelopes from a live topic through Spark's topic connector (its jar must
    be on the classpath); the same jobs run on them as on exports."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()
