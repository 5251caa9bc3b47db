"""Data-quality reports: quarantines, schema drift and duplicate payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.decode import (
    computed_once, is_json_object, is_valid_utf8, value_text,
)

def json_type(variant: Column) -> Column:
    """JSON type name of a Variant value."""
    t = F.call_function("schema_of_variant", variant)
    return (F.when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .otherwise("number"))


def explode_fields(df: DataFrame, variant: str) -> DataFrame:
    """Lateral join of every row with the (pos, key, value) entries of a Variant
    object (key per field) or array (pos per element)."""
    spark = df.sparkSession
    return df.lateralJoin(spark.tvf.variant_explode(F.col(variant).outer()))


def quarantine_reason(value: Column, valid_object: Column | None = None) -> Column:
    """Why a payload cannot be read as a JSON object, or null if it can.

    The first matching reason applies: 'empty' (null or no bytes),
    'bad_utf8' (invalid UTF-8, even if the repaired text parses) and
    'not_object' (not one complete JSON object). ``valid_object`` may carry
    that last test from a parse that already made it.
    """
    is_object = valid_object if valid_object is not None else is_json_object(value_text(value))
    return (F.when(value.isNull() | (F.octet_length(value) == 0), "empty")
            .when(~is_valid_utf8(value), "bad_utf8")
            .when(~is_object, "not_object"))


def click_quarantine(envelopes: DataFrame) -> DataFrame:
    """Unreadable click records with their raw text and the reason.

    Failing records are few, so they are filtered before the deduplicating
    shuffle and only they are moved.
    """
    staged = computed_once(
        envelopes.withColumnRenamed("timestamp", "broker_time"),
        ["partition", "offset", "broker_time"],
        {"reason": quarantine_reason(F.col("value")), "raw": value_text(F.col("value"))})
    return (staged.where(F.col("reason").isNotNull())
            .dropDuplicates(["partition", "offset"]))


def _json_objects(envelopes: DataFrame) -> DataFrame:
    """Distinct records whose payload is one complete JSON object, as Variant."""
    text = value_text(F.col("value"))
    candidates = (envelopes.select("partition", "offset", text.alias("text"))
                  .where(is_json_object(F.col("text")))
                  .dropDuplicates(["partition", "offset"]))
    return (computed_once(candidates, ["partition", "offset"],
                          {"v": F.call_function("try_parse_json", F.col("text"))})
            .where(F.col("v").isNotNull()))


def _type_inventory(fields: DataFrame, name: str, count_name: str,
                    declared: Column) -> DataFrame:
    return (fields.groupBy(name)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.array_sort(F.collect_set("json_type")).alias("json_types"))
            .select(name, count_name, "json_types", declared.alias("declared")))


def click_field_inventory(envelopes: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Top-level fields of click payloads: how many objects carry each, with
    which JSON types, and whether the event schema declares it."""
    fields = (explode_fields(_json_objects(envelopes), "v")
              .select(F.col("key").alias("field"), json_type(F.col("value")).alias("json_type")))
    return _type_inventory(fields, "field", "records",
                           F.col("field").isin(list(declared)))


def duplicate_payloads(envelopes: DataFrame) -> DataFrame:
    """Payloads published more than once, with how far apart the copies landed.

    Records are grouped by the SHA-256 of their bytes, so the shuffle moves
    32-byte digests instead of whole payloads.
    """
    records = (envelopes.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
               .select("partition", "offset", F.col("timestamp").alias("broker_time"),
                       F.sha2(F.col("value"), 256).alias("value_sha256"))
               .dropDuplicates(["partition", "offset"]))
    return (records.groupBy("value_sha256")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("partition").cast("int").alias("partitions"),
                 F.min("broker_time").alias("first_time"),
                 F.max("broker_time").alias("last_time"))
            .where(F.col("copies") >= 2)
            .select("value_sha256", "copies", "partitions", "first_time", "last_time",
                    F.floor((F.unix_micros("last_time") - F.unix_micros("first_time"))
                            / F.lit(1000)).cast("long").alias("spread_ms")))


def _profile_users_variant(envelopes: DataFrame) -> DataFrame:
    """Profile payload objects whose results is an array: one row per user object."""
    objects = _json_objects(envelopes).select(
        "partition", "offset", F.call_function("variant_get", F.col("v"), F.lit("$.results"))
        .alias("results"))
    arrays = objects.where(F.call_function("schema_of_variant", F.col("results"))
                           .startswith("ARRAY"))
    users = (explode_fields(arrays, "results")
             .select("partition", "offset", F.col("pos").alias("position"),
                     F.col("value").alias("user")))
    return users.where(json_type(F.col("user")) == "object")


def profile_field_inventory(envelopes: DataFrame, declared_paths: Sequence[str],
                            declared_maps: Sequence[str]) -> DataFrame:
    """Dotted field paths of profile user objects, descending into objects only.

    Each level is one lateral explode over the previous level's object
    values, written once to the scratch folder so deeper levels never
    re-parse the payloads; the loop stops at the first level without objects.
    """
    from clickflow.session import stage
    users = stage(_profile_users_variant(envelopes), "profile-user-objects")
    frontier = users.select("partition", "offset", "position",
                            F.lit(None).cast("string").alias("path"), F.col("user").alias("node"))
    levels = []
    while True:
        fields = stage(explode_fields(frontier, "node").select(
            "partition", "offset", "position",
            F.when(F.col("path").isNull(), F.col("key"))
            .otherwise(F.concat_ws(".", "path", "key")).alias("path"),
            F.col("value").alias("node"),
            json_type(F.col("value")).alias("json_type")), "profile-user-fields")
        levels.append(fields.select("path", "json_type"))
        frontier = fields.where(F.col("json_type") == "object").select(
            "partition", "offset", "position", "path", "node")
        if frontier.isEmpty():
            break
    all_fields = levels[0]
    for extra in levels[1:]:
        all_fields = all_fields.unionByName(extra)
    declared = F.col("path").isin(list(declared_paths))
    for m in declared_maps:
        declared = declared | (F.col("path") == m) | F.col("path").startswith(m + ".")
    return _type_inventory(all_fields, "path", "users", declared)


def profile_payload_validation(envelopes: DataFrame) -> DataFrame:
    """Classify each profile record; the first matching status wins.

    'not_object' (null, invalid UTF-8 or not one JSON object), 'no_results'
    (results missing, null or not an array), 'empty' (empty array),
    'count_mismatch' (info.results is a number other than the array length),
    else 'ok'. Types are read from a Variant so a quoted number is not taken
    for a number.
    """
    text = value_text(F.col("value"))
    staged = (envelopes.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                               F.col("value").isNotNull().alias("present"),
                               F.coalesce(is_valid_utf8(F.col("value")), F.lit(False)).alias("utf8"),
                               text.alias("text"))
              .dropDuplicates(["partition", "offset"]))
    parsed = staged.select(
        "partition", "offset", "broker_time",
        (F.col("present") & F.col("utf8") & is_json_object(F.col("text"))).alias("shaped"),
        F.call_function("try_parse_json", F.col("text")).alias("v"))
    results = F.call_function("variant_get", F.col("v"), F.lit("$.results"))
    info_results = F.call_function("variant_get", F.col("v"), F.lit("$.info.results"))
    typed = parsed.select(
        "partition", "offset", "broker_time",
        (F.col("shaped") & F.col("v").isNotNull()
         & (json_type(F.col("v")) == "object")).alias("is_object"),
        (json_type(results) == "array").alias("has_array"),
        F.expr("try_variant_get(v, '$.results', 'array<variant>')").alias("arr"),
        (json_type(info_results) == "number").alias("info_is_number"),
        F.expr("try_variant_get(v, '$.info.results', 'decimal(38,6)')").alias("info_n"))
    with_counts = typed.select(
        "*",
        F.when(F.col("has_array"), F.size("arr")).otherwise(0).alias("n"),
        F.when(F.col("has_array"), F.expr(
            "size(filter(arr, e -> coalesce(try_variant_get(e, '$.email', 'string'), '') = ''))"))
        .otherwise(0).alias("no_email_n"))
    status = (F.when(~F.col("is_object"), "not_object")
              .when(~F.col("has_array"), "no_results")
              .when(F.col("n") == 0, "empty")
              .when(F.col("info_is_number") & (F.col("info_n") != F.col("n")), "count_mismatch")
              .otherwise("ok"))
    return with_counts.select(
        "partition", "offset", "broker_time", status.alias("status"),
        F.when(F.col("is_object"), F.col("n")).otherwise(0).cast("int").alias("users"),
        F.when(F.col("is_object"), F.col("no_email_n")).otherwise(0).cast("int").alias("no_email"))
