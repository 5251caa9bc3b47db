"""Removes lines that many documents share: menus, notices, licence texts.

Only hashes of lines move between tasks. They are dealt out in ranges of
(hash, document), so a line found in a third of all documents is spread over
many tasks, and sorted by position inside a document. The result is, for each
document, a bitmap of the lines to keep, compressed to runs; texts stay where
they are until the runs are applied to them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import stage
from clickflow.sources.topics import bounded_broadcast

SPACE = " \t\n\x0b\x0c\r"
HASH = ["_hash", "_hash2"]
DOCUMENT = ["_id", "_text_hash"]


def lines_of(text: Column | str) -> Column:
    """The lines of a text; a null text is one empty line."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column | str) -> Column:
    """What makes two lines equal: no outer white space, a-z for A-Z."""
    bare = F.btrim(line, F.lit(SPACE))
    # Lower-casing is fast, but right only where no letter lies outside ASCII.
    return (F.when(F.octet_length(bare) == F.length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


def _identified(docs: DataFrame) -> DataFrame:
    """Rows that share an id but not a text are documents of their own."""
    return docs.withColumns({"_id": F.col("doc_id"), "_text_hash": F.xxhash64("text")})


def keep_runs(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
              keep_first: bool = False) -> DataFrame:
    """Which lines to keep, for each document of ``docs`` that loses any.

    Lines are equal if their keys are (see :func:`line_key`). A key of at least
    ``min_chars`` characters found in at least ``min_docs`` documents loses all
    its lines; with ``keep_first`` its first line stays, in order of document
    and position. Keys are compared by 128-bit hashes.

    Returns ``_id`` (the ``doc_id``), ``_text_hash``, ``dropped`` (how many
    lines go) and ``runs``, the bitmap of kept lines as runs of ones: each has
    a first line, counted from 0, and a length.
    """
    bare = F.btrim("_text", F.lit(SPACE))
    hashes = stage(
        _identified(docs.select("doc_id", "text"))
        .select(*DOCUMENT, lines_of("text").alias("_all"), F.size(lines_of("text")).alias("_lines"))
        .select(*DOCUMENT, "_lines", F.posexplode("_all").alias("_line", "_text"))
        .where(F.length(bare) >= max(min_chars, 1)).withColumn("_key", line_key("_text"))
        .select(F.xxhash64("_key").alias("_hash"), F.xxhash64(F.lit(1), "_key").alias("_hash2"),
                *DOCUMENT, "_line", "_lines"), "line-hashes")
    inside = Window.partitionBy(*HASH, *DOCUMENT).orderBy("_line")
    placed = stage(hashes.repartitionByRange(*HASH, *DOCUMENT)
                   .withColumn("_first", F.row_number().over(inside) == 1), "sorted-line-hashes")
    shared = (placed.where("_first").groupBy(*HASH)
              .agg(F.count(F.lit(1)).alias("_docs"), F.min(F.struct(*DOCUMENT, "_line")).alias("_keep"))
              .where(F.col("_docs") >= min_docs).drop("_docs"))
    if not keep_first:
        shared = shared.drop("_keep")
    dropped = placed.join(bounded_broadcast(stage(shared, "shared-lines")), HASH)
    if keep_first:
        dropped = dropped.where(~F.struct(*DOCUMENT, "_line").eqNullSafe(F.col("_keep")))
    # Between two dropped lines, and before the first and behind the last, lies a run.
    edges = F.concat(F.array(F.lit(-1)), F.sort_array(F.collect_set("_line")), F.array(F.max("_lines")))
    runs = F.transform("_edges", lambda at, i: F.struct(
        (at + 1).alias("first"), (F.get("_edges", i + 1) - at - 1).alias("length")))
    return (dropped.groupBy(*DOCUMENT).agg(edges.alias("_edges"))
            .select(*DOCUMENT, (F.size("_edges") - 2).cast("long").alias("dropped"),
                    F.filter(runs, lambda r: r["length"] > 0).alias("runs")))


def without_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                         keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that :func:`keep_runs` drops.

    ``text`` becomes the remaining lines joined by line feeds; ``n_lines`` and
    ``n_dropped`` count the lines before and those dropped, and replace columns
    of those names. A null or empty text is one empty line, which stays. Rows
    repeated with the same id and text count as one document.
    """
    runs = keep_runs(docs, min_docs, min_chars, keep_first).withColumnsRenamed(
        {c: f"{c}_of_runs" for c in DOCUMENT})
    rows = _identified(docs.drop("n_lines", "n_dropped", "dropped", "runs"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of_runs")) for c in DOCUMENT]
    # The array around the lines has them split once, not once for each run.
    kept = F.transform(F.array(lines_of("text")), lambda lines: F.flatten(F.transform(
        "runs", lambda r: F.slice(lines, r["first"] + 1, r["length"]))))[0]
    return (rows.join(runs, same[0] & same[1], "left")
            .withColumn("n_lines", F.size(lines_of("text")).cast("long"))
            .withColumn("n_dropped", F.coalesce("dropped", F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("runs").isNull(), F.coalesce("text", F.lit("")))
                        .otherwise(F.array_join(kept, "\n")))
            .drop(*DOCUMENT, *runs.columns))
