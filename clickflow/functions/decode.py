"""Decoding message payloads.

Payloads are bytes. They are read as UTF-8, with invalid byte sequences
replaced by U+FFFD, so one bad byte does not lose the record. All helpers are
built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON treats as insignificant white space around a document.
_JSON_SPACE = " \t\n\r"


def value_text(value: Column) -> Column:
    """Bytes -> UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.call_function("is_valid_utf8", value.cast("string"))


def value_length(value: Column) -> Column:
    """Payload size in bytes; a null payload counts 0."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_SPACE))


def looks_like_object(text: Column) -> Column:
    """Cheap shape test: the text is wrapped in braces.

    Malformed text inside the braces already parses to nulls; this test
    rejects arrays and scalars.
    """
    s = _stripped(text)
    return s.startswith("{") & s.endswith("}")


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object and nothing else.

    Between brackets, such a text is an array of one element; text behind the
    object makes that array malformed or longer.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(looks_like_object(text) & alone, F.lit(False))


def ends_with_object(text: Column) -> Column:
    """For text whose start parsed as an object: whether nothing follows it.

    A closing brace that is the only one ends the object; only texts with more
    need the full test.
    """
    s = _stripped(text)
    return looks_like_object(text) & ((F.instr(s, "}") == F.length(s)) | is_json_object(text))


def computed_once(df, keep, exprs: dict[str, Column]):
    """Select ``keep`` plus named expressions evaluated exactly once per row.

    The expressions come out of a one-row generator. Catalyst does not push
    filters on generator output below the generator, so a later filter on an
    expensive column (a parse, a validity test) neither re-evaluates it nor
    moves it in front of an earlier repartition.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
