"""Column helpers for long texts with very many spans.

Cutting a string at a far position and growing an array element by element
both take time in proportion to what lies before. These helpers work in
blocks instead, so a text with a hundred thousand spans stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
PIECE_CHARS = 1024


def computed(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """The array ``items`` as an array of arrays of at most ``BLOCK`` elements."""
    return computed(items, lambda a: F.when(F.size(a) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(a) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(a, b * BLOCK + 1, F.lit(BLOCK)))).otherwise(F.array()))


def running(numbers: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``numbers``, those before it combined by ``step``, from 0."""
    def scanned(values: Column, first: Column) -> Column:
        return F.aggregate(
            values, F.struct(first.alias("now"), F.array().cast("array<int>").alias("before")),
            lambda done, v: F.struct(step(done["now"], v).alias("now"),
                                     F.concat(done["before"], F.array(done["now"])).alias("before")))["before"]

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), step))
        return F.flatten(F.zip_with(blocks, scanned(totals, F.lit(0)), scanned))

    return computed(in_blocks(numbers), joined)


def pieces(text: Column) -> Column:
    """A text as an array of pieces, for ``cut``."""
    return F.when(F.length(text) > PIECE_CHARS, F.regexp_extract_all(
        text, F.lit("(?s).{1,%d}" % PIECE_CHARS), F.lit(0))).otherwise(F.array(text))


def cut(text_pieces: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text from ``start`` on, counted from 0."""
    first = F.floor(start / PIECE_CHARS).cast("int")
    last = F.floor((start + length) / PIECE_CHARS).cast("int")
    return F.substring(F.array_join(F.slice(text_pieces, first + 1, last - first + 1), ""),
                       (start - first * PIECE_CHARS + 1).cast("int"), length.cast("int"))
