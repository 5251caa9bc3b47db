"""Relational database sink over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the table's rows with ``df``, keeping its definition.

    Used with complete-mode aggregates: every batch carries the whole current
    result, so truncate-and-insert leaves exactly one row per key even when a
    batch is retried.
    """
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))
