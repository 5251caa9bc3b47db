"""Profile index maintenance: upsert resolution, rejects, history and reports.

The index keeps one document per email. Instead of a MERGE, resolution is an
aggregation: old documents and incoming users are unioned and each doc_id
keeps the row with the highest (priority, broker time, partition, offset,
array position), old documents having the lowest priority. ``max_by`` is a
partial aggregate, so a key that recurs in every payload collapses map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.ordered import time_bucket, with_previous
from clickflow.schemas import PROFILE_DOCUMENT_COLUMNS
from clickflow.session import stage

INDEX = "user_profiles"
FIELDS = list(PROFILE_DOCUMENT_COLUMNS)
VERSION_FIELDS = [c for c in FIELDS if c != "email"]
HOUR_US = 3600 * 1_000_000
USER_ORDER = ("broker_time", "partition", "offset", "position")


def trim_space(col):
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def has_email(col="email"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def rejected_users(users: DataFrame) -> DataFrame:
    """Users that cannot be indexed: email null or empty (spaces are kept)."""
    return (users.where(~F.coalesce(has_email(), F.lit(False)))
            .select("partition", "offset", "position", "broker_time",
                    "first_name", "last_name", "phone"))


def _order_key():
    return F.struct("broker_time", "partition", "offset", "position")


def latest_per_email(users: DataFrame) -> DataFrame:
    """The winning user per email among incoming users only."""
    return (users.where(has_email())
            .groupBy("email")
            .agg(F.max_by(F.struct(*FIELDS), _order_key()).alias("d"),
                 F.max(_order_key()).alias("k"))
            .select(F.col("email").alias("doc_id"), "d.*", "k"))


def resolve_index(old_docs: DataFrame, users: DataFrame, index: str = INDEX,
                  order=USER_ORDER, extra=()) -> DataFrame:
    """Documents of ``index`` after upserting ``users`` keyed by email.

    The user that comes last by ``order`` replaces the whole document, nulls
    included; documents no user touched keep their stored values. ``extra``
    names columns of ``users`` to add, null for untouched documents.
    """
    def absent(columns):
        return [F.lit(None).cast(users.schema[c].dataType).alias(c) for c in columns]

    old = (old_docs.where(F.col("index_name") == index)
           .select("doc_id", F.struct(*FIELDS, *absent(extra)).alias("d"),
                   F.struct(F.lit(0).alias("prio"), *absent(order)).alias("k")))
    new = (users.where(has_email())
           .select(F.col("email").alias("doc_id"), F.struct(*FIELDS, *extra).alias("d"),
                   F.struct(F.lit(1).alias("prio"), *order).alias("k")))
    return (old.unionByName(new)
            .groupBy("doc_id")
            .agg(F.max_by("d", "k").alias("d"))
            .select("doc_id", "d.*"))


def golden_records(old_docs: DataFrame, users: DataFrame, prefix: str = INDEX) -> DataFrame:
    """One record per person, merged from the indexes matching ``prefix*`` and from ``users``.

    A person is an email whatever its case and outer spaces. Each field comes
    from the newest version that fills it, so a newer gap never hides an older
    value. Versions without a time are oldest; at equal times users are newer
    than documents. ``versions`` counts what was merged.
    """
    docs = (old_docs.where(F.col("index_name").startswith(prefix))
            .select(*FIELDS, F.struct(
                F.col("indexed_at").alias("time"), F.lit(0).alias("kind"), F.lit(None).cast("int").alias("partition"),
                F.lit(None).cast("long").alias("offset"), F.lit(None).cast("int").alias("position"),
                "index_name", "doc_id").alias("age")))
    new = users.select(*FIELDS, F.struct(
        F.col("broker_time").alias("time"), F.lit(1).alias("kind"), "partition", "offset", "position",
        F.lit(None).cast("string").alias("index_name"), F.lit(None).cast("string").alias("doc_id")).alias("age"))
    filled = {c: F.when(trim_space(F.col(c)) != "", F.col("age")) for c in VERSION_FIELDS}
    return (docs.unionByName(new).withColumn("email", F.lower(trim_space(F.col("email"))))
            .where(F.col("email") != "")
            .groupBy("email")
            .agg(*[F.max_by(c, age).alias(c) for c, age in filled.items()],
                 F.count(F.lit(1)).alias("versions"), F.max("age.time").alias("updated_at")))


def document_count(index_docs: DataFrame) -> DataFrame:
    return index_docs.agg(F.count(F.lit(1)).alias("documents"))


def nationality_counts(index_docs: DataFrame) -> DataFrame:
    return index_docs.groupBy("nationality").agg(F.count(F.lit(1)).alias("documents"))


def field_completeness(users: DataFrame) -> DataFrame:
    """Share of incoming users missing each document field (null or blank)."""
    missing = [F.sum(F.when(F.col(c).isNull() | (trim_space(F.col(c)) == ""), 1).otherwise(0))
               .alias(c) for c in FIELDS]
    totals = users.agg(F.count(F.lit(1)).alias("users"), *missing)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("field"),
                                           F.col(c).cast("long").alias("missing"))
                                  for c in FIELDS])).alias("s")
    return (totals.select("users", stacked)
            .select("s.field", "users", "s.missing",
                    (F.col("s.missing") / F.col("users")).alias("missing_share")))


def email_variants(users: DataFrame) -> DataFrame:
    """Emails arriving in several spellings that differ in case or outer spaces."""
    normalized = F.lower(trim_space(F.col("email")))
    return (users.where(F.col("email").isNotNull())
            .select(normalized.alias("normalized"), "email")
            .where(F.col("normalized") != "")
            .distinct()
            .groupBy("normalized")
            .agg(F.count(F.lit(1)).cast("int").alias("variants"),
                 F.array_sort(F.collect_list("email")).alias("raw_emails"))
            .where(F.col("variants") >= 2))


def age_bands(users_with_age: DataFrame) -> DataFrame:
    """Winners per email among incoming users, by gender and ten-year age band."""
    winners = (users_with_age.where(has_email())
               .groupBy("email")
               .agg(F.max_by(F.struct("gender", "age"), _order_key()).alias("w"))
               .select("w.gender", "w.age"))
    whole = F.col("age").rlike(r"^-?[0-9]+$")
    return (winners.where(whole)
            .select("gender", (F.floor(F.col("age").try_cast("int") / 10) * 10).try_cast("int")
                    .alias("age_band"))
            .where(F.col("age_band").isNotNull())
            .groupBy("gender", "age_band")
            .agg(F.count(F.lit(1)).alias("users")))


def change_history(users: DataFrame, bucket_us: int = HOUR_US,
                   stage_starts: bool = True) -> DataFrame:
    """Slowly changing history: one row per version of each email's fields.

    A user starts a new version when any field differs from the previous
    user of the same email (nulls equal). Previous users are found per
    (email, broker hour) with boundary stitching, and version numbers come
    from per-hour start counts plus a rank inside the hour, so an email that
    recurs in every payload never lands in a single task.
    """
    rows = (users.where(has_email())
            .select("email", "broker_time", "partition", "offset", "position", *VERSION_FIELDS,
                    F.struct(*VERSION_FIELDS).alias("fields")))
    order = ["broker_time", "partition", "offset", "position"]
    bucket = time_bucket(F.col("broker_time"), bucket_us)
    linked = with_previous(rows, ["email"], order, bucket, ["fields"])
    starts = (linked.where(~F.col("has_prev")
                           | ~F.col("fields").eqNullSafe(F.col("prev_fields")))
              .withColumn("_hour", bucket)
              .drop("fields", "prev_fields", "has_prev", "first_in_bucket"))
    if stage_starts:
        starts = stage(starts, "profile-version-starts")
    per_hour = starts.groupBy("email", "_hour").agg(F.count(F.lit(1)).alias("n"))
    wh = (Window.partitionBy("email").orderBy("_hour")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_hour.select("email", "_hour",
                              F.coalesce(F.sum("n").over(wh), F.lit(0)).alias("before"))
    wi = Window.partitionBy("email", "_hour").orderBy(*order)
    numbered = (starts.join(offsets, ["email", "_hour"])
                .withColumn("version", (F.col("before") + F.row_number().over(wi)).cast("int")))
    if stage_starts:
        numbered = stage(numbered, "profile-versions")
    nxt = numbered.select("email", (F.col("version") - 1).alias("version"),
                          F.col("broker_time").alias("valid_to"))
    return (numbered.join(nxt, ["email", "version"], "left")
            .select("email", "version", F.col("broker_time").alias("valid_from"), "valid_to",
                    *VERSION_FIELDS))


def stale_documents(old_docs: DataFrame, users: DataFrame, as_of: str,
                    index: str = INDEX) -> DataFrame:
    """Documents of ``index`` whose doc_id matches no incoming email."""
    emails = users.where(F.col("email").isNotNull()).select("email").distinct()
    docs = old_docs.where(F.col("index_name") == index)
    stale = docs.join(emails, docs.doc_id == emails.email, "left_anti")
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("indexed_at"))
                  / F.lit(86_400_000_000))
    return stale.select("doc_id", "email", "indexed_at", age.cast("int").alias("age_days"))


def cross_index_duplicates(old_docs: DataFrame, prefix: str = INDEX) -> DataFrame:
    """People held more than once across indexes matching ``prefix*``, by email.

    ``latest_index`` is the index of the most recently written document, ties
    by index name; documents without a write time rank last.
    """
    key = F.lower(trim_space(F.col("email")))
    docs = (old_docs.where(F.col("index_name").startswith(prefix))
            .select(key.alias("email"), "index_name", "indexed_at")
            .where(F.col("email").isNotNull() & (F.col("email") != "")))
    newest_first = F.struct(F.coalesce(-F.unix_micros("indexed_at"), F.lit(1 << 62)),
                            F.col("index_name"))
    return (docs.groupBy("email")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.array_sort(F.collect_set("index_name")).alias("indexes"),
                 F.min_by("index_name", newest_first).alias("latest_index"))
            .where(F.col("documents") >= 2))


def pattern_scan(old_docs: DataFrame, prefix: str = INDEX) -> DataFrame:
    """All documents of every index whose name starts with ``prefix``."""
    return old_docs.where(F.col("index_name").startswith(prefix)).select(
        "index_name", "doc_id", *FIELDS, "indexed_at")


def latest_documents(old_docs: DataFrame, n: int = 20, prefix: str = INDEX) -> DataFrame:
    """The ``n`` most recently written documents, newest first (a top-n report)."""
    w = Window.orderBy(F.desc_nulls_last("indexed_at"), F.asc("doc_id"), F.asc("index_name"))
    top = (pattern_scan(old_docs, prefix)
           .orderBy(F.desc_nulls_last("indexed_at"), F.asc("doc_id"), F.asc("index_name"))
           .limit(n))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "index_name", "doc_id",
                      "email", "first_name", "last_name", "indexed_at")
