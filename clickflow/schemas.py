"""Declared schemas of the topic envelope, click events and profile payloads."""

from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)

# Columns a message-topic source hands to Spark for every record.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The five declared fields of a click event.
CLICK_EVENT = StructType([
    StructField("user_id", IntegerType()),
    StructField("timestamp", TimestampType()),
    StructField("page_url", StringType()),
    StructField("action", StringType()),
    StructField("duration_ms", LongType()),
])
CLICK_EVENT_FIELDS = tuple(f.name for f in CLICK_EVENT.fields)

# Undeclared text fields some jobs read from the same payload; parsing them in
# the same pass costs nothing extra, and unused ones are pruned by Catalyst.
CLICK_EXTRA_FIELDS = ("event_id", "session_id", "device_id", "referrer", "user_agent")

CLICK_EVENT_WIDE = StructType(
    CLICK_EVENT.fields + [StructField(n, StringType()) for n in CLICK_EXTRA_FIELDS])

_TEXT_MAP = MapType(StringType(), StringType())

PROFILE_USER = (
    StructType()
    .add("gender", StringType())
    .add("name", StructType()
         .add("title", StringType())
         .add("first", StringType())
         .add("last", StringType()))
    .add("location", StructType()
         .add("street", StructType()
              .add("number", StringType())
              .add("name", StringType()))
         .add("city", StringType())
         .add("state", StringType())
         .add("country", StringType())
         .add("postcode", StringType())
         .add("timezone", StructType()
              .add("offset", StringType())
              .add("description", StringType())))
    .add("email", StringType())
    .add("phone", StringType())
    .add("nat", StringType())
    .add("login", _TEXT_MAP)
    .add("dob", _TEXT_MAP)
    .add("registered", _TEXT_MAP)
    .add("id", _TEXT_MAP)
    .add("picture", _TEXT_MAP)
)

PROFILE_PAYLOAD = (
    StructType()
    .add("results", ArrayType(PROFILE_USER))
    .add("info", _TEXT_MAP)
)

# The nine document fields written to the profile index, in output order,
# with the payload path each one comes from.
PROFILE_DOCUMENT_FIELDS = (
    ("gender", "gender"),
    ("email", "email"),
    ("nationality", "nat"),
    ("phone", "phone"),
    ("first_name", "name.first"),
    ("last_name", "name.last"),
    ("timezone_desc", "location.timezone.description"),
    ("city", "location.city"),
    ("country", "location.country"),
)
PROFILE_DOCUMENT_COLUMNS = tuple(n for n, _ in PROFILE_DOCUMENT_FIELDS)

# Top-level click fields the event schema declares.
DECLARED_CLICK_FIELDS = CLICK_EVENT_FIELDS

# Declared user paths of the profile schema; map fields count with all their
# sub-paths.
DECLARED_PROFILE_PATHS = (
    "gender", "name", "name.title", "name.first", "name.last",
    "location", "location.street", "location.street.number",
    "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "location.timezone",
    "location.timezone.offset", "location.timezone.description",
    "email", "phone", "nat",
)
DECLARED_PROFILE_MAPS = ("login", "dob", "registered", "id", "picture")
