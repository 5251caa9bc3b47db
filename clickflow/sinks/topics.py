"""Publishing rows as topic messages.

Messages carry the envelope a topic source reads back: key, value (UTF-8
JSON bytes), topic, partition, offset, timestamp and timestampType. A row's
number is recorded before its message is written and never changes, so a later
run publishes only what is new, behind all earlier messages. Unkeyed
messages are spread round-robin: message number ``seq`` goes to partition
``seq mod n`` at offset ``seq div n``, so every partition's offsets are dense
from 0 and rise with ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickflow.operators.ordered import numbered

# Event-time text written into published payloads: ISO-8601, microseconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_value(columns: Sequence[str], time_format: str = EVENT_TIME_FORMAT) -> Column:
    """UTF-8 JSON object of ``columns``; timestamps keep all six fraction digits."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in columns]),
                              {"timestampFormat": time_format, "ignoreNullFields": "false"}),
                    "UTF-8")


def _written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``; without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def numbered_once(rows: DataFrame, identity: Sequence[str], order: Sequence[str],
                  log: str) -> DataFrame:
    """Give each row a number ``seq`` that it keeps for good, and return the log of all.

    Rows whose ``identity`` is in the log already stay as they are there. New
    ones are appended and numbered in ``order``, after the largest number so far,
    even if they would have sorted before earlier ones. One run at a time may
    use a log.
    """
    schema = StructType([*rows.schema.fields, StructField("seq", LongType())])
    known = _written(rows.sparkSession, log, schema)
    start = known.agg(F.max("seq")).first()[0]
    fresh = rows.join(known.select(*identity), list(identity), "left_anti").select(*rows.columns)
    (numbered(fresh, list(order), "seq")
     .withColumn("seq", F.col("seq") + F.lit(0 if start is None else start + 1))
     .write.mode("append").parquet(log))
    return rows.sparkSession.read.schema(schema).parquet(log)


def round_robin_messages(rows: DataFrame, columns: Sequence[str], topic: str, partitions: int,
                         time_col: str) -> DataFrame:
    """Lay out rows numbered by ``seq`` as unkeyed round-robin messages."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        json_value(columns).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod("seq", F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("seq") / partitions).cast("long").alias("offset"),
        F.col(time_col).alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_topic(messages: DataFrame, path: str) -> None:
    """Append messages to a topic export folder, one subfolder per partition.

    Offsets already in the folder are left out, so publishing the same
    numbered messages again adds nothing.
    """
    there = _written(messages.sparkSession, path, "partition int, offset long")
    messages = messages.join(there, ["partition", "offset"], "left_anti")
    messages.write.mode("append").partitionBy("partition").parquet(path)
