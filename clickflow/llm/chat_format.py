"""Chat conversations as one training string each, with typed content parts.

A turn holds ordered parts: text, image, audio or document. A visitor turns
each part into what stands in the string: text as written, attachments as a
placeholder, with the attachment's reference and the number of tokens it will
take once expanded kept beside the string. A turn reads

    <s>[INST]role[/INST]content</s>

and these four control strings are escaped inside roles and texts by a
backslash behind their first character, one more if there are some already, so
the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.spans import computed, cut, pieces

PARTS = "array<struct<type:string,text:string,ref:string,units:bigint>>"
# Tokens of one unit: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

_CONTROL = r"([<\[])(\\*)(/?)(s>|INST\])"
_ESCAPED = r"([<\[])(\\*)\\(/?)(s>|INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string occurs; ``unescape`` undoes it."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3$4")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3$4")


def text_part(text: Column | str) -> Column:
    """Content that is one text part."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units"))).cast(PARTS)


def _visited(part: Column) -> Column:
    """What a part contributes: the string, and for attachments their tokens."""
    shown = F.when(part["type"] == "text", F.coalesce(part["text"], F.lit("")))
    tokens = F.lit(None).cast("bigint")
    for kind, each in UNIT_TOKENS.items():
        shown = shown.when(part["type"] == kind, F.lit(f"({kind})"))
        tokens = F.when(part["type"] == kind,
                        F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
    return F.struct(escape(shown.otherwise(F.lit(""))).alias("shown"), part["type"].alias("type"),
                    part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and
    length, in characters, of each assistant turn's content in ``formatted``),
    ``attachments`` (type, ref and expanded tokens in order of appearance) and
    ``attachment_tokens``.

    Turns are ordered by ``turn``; equal or null numbers by role, then
    content. Repeated rows are repeated turns. A null role or text counts as
    empty, a null part list as no content, a part of unknown type as nothing.
    Turns without ``conv_id`` form one conversation. Other columns are
    ignored. A conversation is one string, so its turns meet in one task.
    """
    visited = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.transform(F.coalesce("parts", F.array().cast(PARTS)), _visited).alias("parts"))
    content = F.array_join(F.transform("parts", lambda p: p["shown"]), "")
    files = F.filter(F.transform("parts", lambda p: F.struct(p["type"], p["ref"], p["tokens"])),
                     lambda p: p["tokens"].isNotNull())
    head = F.concat(F.lit("<s>[INST]"), escape(F.col("role")), F.lit("[/INST]"))
    turn = (visited.select("conv_id", "turn", "role", content.alias("content"), head.alias("head"),
                           files.alias("files"))
            .withColumn("length", (F.length("head") + F.length("content") + 4).cast("bigint")))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "content", "files")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = turn.withColumn("at", F.coalesce(F.sum("length").over(before), F.lit(0).cast("bigint")))
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("at", "role", "content", "head", "files"))).alias("turns"))
    return (gathered.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(
            t["head"], t["content"], F.lit("</s>"))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
            (t["at"] + F.length(t["head"])).alias("start"),
            F.length(t["content"]).cast("bigint").alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"))
        .withColumn("attachment_tokens", F.aggregate(
            "attachments", F.lit(0).cast("bigint"), lambda total, f: total + f["tokens"])))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation as (role, text) structs, unescaped."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.split(formatted, "</s>", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<s>\[INST\](.*?)\[/INST\]", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^<s>\[INST\].*?\[/INST\]", "")).alias("text")))


def loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """All text under the loss mask, unescaped."""
    formatted, spans = (F.col(c) if isinstance(c, str) else c for c in (formatted, spans))
    return computed(pieces(formatted), lambda text: F.array_join(F.transform(
        spans, lambda s: unescape(cut(text, s["start"], s["length"]))), ""))
