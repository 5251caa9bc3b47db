"""Typed click events from topic envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType, VariantType

from clickflow.functions.decode import computed_once, ends_with_object, is_json_object, value_text
from clickflow.schemas import CLICK_EVENT_FIELDS, CLICK_EVENT_WIDE

# Text fields must hold JSON strings and event time must be ISO-8601 text or
# a JSON number of epoch seconds. The fast typed parse reads any scalar as
# text, so only values whose text could have come from a number, boolean,
# object or array are re-checked through a Variant parse that knows the JSON
# type; ordinary strings never take that path.
_TEXT_FIELDS = {f.name for f in CLICK_EVENT_WIDE.fields if isinstance(f.dataType, StringType)}
_PARSE_SCHEMA = StructType([
    StructField(f.name, StringType() if f.name == "timestamp" else f.dataType)
    for f in CLICK_EVENT_WIDE.fields])

# Event-time text: date, 'T' or a space, time with 0 to 6 fraction digits,
# optional 'Z' or +hh:mm / -hh:mm zone; zone-less text is UTC.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
JSON_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
NOT_A_STRING = r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|\{.*\}|\[.*\])$"
# First characters of the text Spark gives for a JSON number, object or array.
_NON_TEXT_STARTS = ("-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "{", "[")


def _json_kind(name: str):
    """JSON type of field ``name`` of the payload, from a Variant parse."""
    value = F.from_json(F.col("_text"), StructType([StructField(name, VariantType())]))[name]
    return F.call_function("schema_of_variant", value)


def _typed(name: str):
    field = F.col(f"_event.{name}")
    if name == "timestamp":
        seconds = field.try_cast("decimal(38,6)")
        return (F.when(field.rlike(ISO_EVENT_TIME), field.try_cast("timestamp"))
                .when(field.rlike(JSON_NUMBER) & (_json_kind(name) != "STRING"),
                      F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000))
                                         .try_cast("long"))))
    if name in _TEXT_FIELDS:
        first = F.substring(field, 1, 1)
        maybe_not_text = (field.isin("true", "false")
                          | (first.isin(*_NON_TEXT_STARTS) & field.rlike(NOT_A_STRING)))
        return F.when(~maybe_not_text | (_json_kind(name) == "STRING"), field)
    return field


# Passing an option keeps the parse whole: without options Catalyst rewrites
# each field read into its own single-field parse of the payload.
CORRUPT = "_corrupt_record"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
VALID_OBJECT = "valid_object"


def parse_clicks(envelopes: DataFrame,
                 fields: Sequence[str] = CLICK_EVENT_FIELDS,
                 keep: Sequence[str] = ("partition", "offset", "broker_time"),
                 with_validity: bool = False) -> DataFrame:
    """Parse click payloads against the declared event schema.

    Works on batch and streaming envelopes. Returns ``keep`` envelope columns
    (``broker_time`` is the broker timestamp, renamed so it cannot clash with
    the event's own ``timestamp``) followed by the requested event fields.
    A field is null when missing, JSON null or of the wrong JSON type (a
    quoted number for an integer, a number or object for a text field); a
    value that is not a JSON object gives nulls in every field. Only the
    requested fields are converted. ``with_validity`` adds ``valid_object``:
    whether the text is one complete JSON object.

    Each payload is parsed exactly once, after any spreading of the input:
    the typed fields come out of a one-row generator, and Catalyst does not
    push filters on generator output below it, so a job's filter on a parsed
    field can neither re-parse the payload nor run before the spread.
    """
    envelope_cols = {
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "broker_time": F.col("timestamp"),
        "topic": F.col("topic"),
        "key": F.col("key"),
        "value": F.col("value"),
    }
    staged = envelopes.select(
        *[envelope_cols[c].alias(c) for c in keep if c != "value"],
        *(["value"] if "value" in keep else []),
        value_text(F.col("value")).alias("_text"),
    )
    schema = StructType([f for f in _PARSE_SCHEMA.fields if f.name in set(fields)]
                        + [StructField(CORRUPT, StringType())])
    parsed = staged.select(
        *keep, "_text",
        ends_with_object(F.col("_text")).alias("_object"),
        F.from_json("_text", schema, PARSE_OPTIONS).alias("_event"),
    )
    out = {f: F.when(F.col("_object"), _typed(f)) for f in fields}
    if with_validity:
        # The parse flags malformed text and wrong field types alike; only
        # flagged rows need the separate object test.
        out[VALID_OBJECT] = F.col("_object") & (
            F.col(f"_event.{CORRUPT}").isNull() | is_json_object(F.col("_text")))
    return computed_once(parsed, keep, out)


def click_events(envelopes: DataFrame,
                 fields: Sequence[str] = CLICK_EVENT_FIELDS,
                 keep: Sequence[str] = ("partition", "offset", "broker_time")) -> DataFrame:
    """Parsed click events, one row per record (whole-row copies removed).

    Parsing happens before deduplication so the deduplicating shuffle moves
    only the narrow typed columns, never the raw payloads.
    """
    ids = [c for c in ("partition", "offset") if c not in keep]
    parsed = parse_clicks(envelopes, fields, tuple(keep) + tuple(ids))
    out = parsed.dropDuplicates(["partition", "offset"])
    return out.drop(*ids) if ids else out
