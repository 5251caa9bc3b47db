"""Locations of the input tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICK_TOPIC = "web_clicks"
PROFILE_TOPIC = "user_api_raw"

# Topic name -> table holding its export.
TOPIC_TABLES = {
    CLICK_TOPIC: "click_messages",
    PROFILE_TOPIC: "profile_messages",
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
