"""Batch jobs over the profile topic and the profile indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.profiles import profile_users
from clickflow.operators import profiles as ops
from clickflow.operators import quality
from clickflow.operators.redaction import without_credentials
from clickflow.schemas import DECLARED_PROFILE_MAPS, DECLARED_PROFILE_PATHS
from clickflow.session import prepare, run_dir, stage
from clickflow.sinks.tables import publish_version, read_current, replace_table, write_table
from clickflow.sinks.topics import write_topic
from clickflow.sources.tables import read_table, table_path
from clickflow.sources.topics import distinct_records, read_topic

# End of the week the profile topic covers; documents older than this and
# never refreshed by a message are stale.
TOPIC_SPAN_END = "2025-12-08 00:00:00"

DOC_FIELDS = ops.FIELDS


def _messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, table_path(root, "profile_messages"))


def _docs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "profile_docs")


def _users(spark: SparkSession, root: str, columns=None) -> DataFrame:
    msgs = _messages(spark, root)
    return profile_users(msgs, columns) if columns else profile_users(msgs)


def profile_users_flatten(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every profile payload exploded into one typed row per user, written to a table."""
    return replace_table(_users(spark, root), out or run_dir(spark, "profile-users"))


def profile_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users the index cannot take (email null or empty), with their origin,
    written to their own table."""
    rejects = ops.rejected_users(_users(spark, root, ("first_name", "last_name", "phone",
                                                      "email")))
    return replace_table(rejects, out or run_dir(spark, "profile-rejects"))


def _rebuilt_index(spark: SparkSession, root: str) -> DataFrame:
    return ops.resolve_index(_docs(spark, root), _users(spark, root, DOC_FIELDS))


def profile_snapshot_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recovery: rebuild user_profiles from the old documents and a full replay
    of the profile topic.

    The rebuilt index is written as a new version under ``out`` and readers
    are switched to it by replacing the version pointer; the previous version
    is kept.
    """
    table_root = out or run_dir(spark, "user-profiles")
    publish_version(_rebuilt_index(spark, root), table_root)
    return read_current(spark, table_root)


def index_document_count(spark: SparkSession, root: str) -> DataFrame:
    """Documents in user_profiles after the upsert resolved repeated emails."""
    return ops.document_count(_rebuilt_index(spark, root))


def profile_nationality_counts(spark: SparkSession, root: str) -> DataFrame:
    """user_profiles documents per nationality after the upsert."""
    return ops.nationality_counts(_rebuilt_index(spark, root))


def profile_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How often each of the nine document fields is missing in incoming users."""
    return ops.field_completeness(_users(spark, root, DOC_FIELDS))


def profile_email_variants(spark: SparkSession, root: str) -> DataFrame:
    """Emails arriving in spellings that differ only in case or outer spaces."""
    return ops.email_variants(_users(spark, root, ("email",)))


def profile_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Age distribution of the newest profile per email, by gender and decade."""
    return ops.age_bands(_users(spark, root, ("email", "gender", "age")))


def profile_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each email's profile with validity intervals."""
    return ops.change_history(stage(_users(spark, root, DOC_FIELDS), "profile-users"))


def index_stale_documents(spark: SparkSession, root: str) -> DataFrame:
    """user_profiles documents no profile message refreshed during the topic's span."""
    return ops.stale_documents(_docs(spark, root), _users(spark, root, ("email",)),
                               TOPIC_SPAN_END)


def profile_cross_index_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """People indexed more than once across the user_profiles* indexes."""
    return ops.cross_index_duplicates(_docs(spark, root))


def index_pattern_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every index named user_profiles* read as one table of documents."""
    return ops.pattern_scan(_docs(spark, root))


def index_latest_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recently written user_profiles* documents."""
    return ops.latest_documents(_docs(spark, root))


def profile_payload_validation(spark: SparkSession, root: str,
                               out: str | None = None) -> DataFrame:
    """Usability status of every profile record, before indexing; records that
    are not 'ok' are written to ``<out>/quarantine``."""
    out = out or run_dir(spark, "profile-validation")
    report = stage(quality.profile_payload_validation(_messages(spark, root)),
                   "profile-validation-report")
    replace_table(report.where(F.col("status") != "ok"), f"{out}/quarantine")
    return replace_table(report, f"{out}/report")


def profile_payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Schema drift: dotted field paths of profile user objects and their types."""
    return quality.profile_field_inventory(_messages(spark, root), DECLARED_PROFILE_PATHS,
                                           DECLARED_PROFILE_MAPS)


def profile_golden_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One merged record per person from the profile indexes and the profile
    topic, each field its newest filled value, written to a table."""
    records = ops.golden_records(_docs(spark, root), _users(spark, root, DOC_FIELDS))
    return write_table(records, out or run_dir(spark, "golden-records"))


REDACTED_TOPIC = "user_api_redacted"


def profile_topic_redacted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The profile topic without the passwords, salts and hashes in its payloads.

    Redacted messages keep their partition and offset and are appended to the
    topic folder ``<out>/topic``. Payloads that cannot be read, and so not
    redacted, go to ``<out>/quarantine`` alone. Returns one row per record, with
    a null value for those.
    """
    out = out or run_dir(spark, "profile-redacted")
    records = distinct_records(_messages(spark, root))
    redacted = stage(without_credentials(records), "profile-redacted")
    write_topic(redacted.where(F.col("value").isNotNull()).select(
        "key", "value", F.lit(REDACTED_TOPIC).alias("topic"), "partition", "offset", "timestamp",
        "timestampType"), f"{out}/topic")
    unread = redacted.where(F.col("value").isNull()).select("partition", "offset")
    write_topic(records.join(unread, ["partition", "offset"]), f"{out}/quarantine")
    return redacted.select("partition", "offset", "timestamp", "value", "removed")
