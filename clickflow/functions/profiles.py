"""Typed profile users from profile-topic envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.decode import is_json_object, value_text
from pyspark.sql.types import ArrayType, StructField, StructType

from clickflow.schemas import PROFILE_DOCUMENT_FIELDS, PROFILE_USER

# Flattened user columns -> path inside one element of ``results``. Map
# fields (login, dob, id) are read by key; a missing key gives null.
USER_LEAVES = (
    ("gender", "gender"),
    ("title", "name.title"),
    ("first_name", "name.first"),
    ("last_name", "name.last"),
    ("street_number", "location.street.number"),
    ("street_name", "location.street.name"),
    ("city", "location.city"),
    ("state", "location.state"),
    ("country", "location.country"),
    ("postcode", "location.postcode"),
    ("tz_offset", "location.timezone.offset"),
    ("timezone_desc", "location.timezone.description"),
    ("email", "email"),
    ("phone", "phone"),
    ("nationality", "nat"),
    ("username", "login['username']"),
    ("dob_date", "dob['date']"),
    ("age", "dob['age']"),
    ("id_name", "id['name']"),
    ("id_value", "id['value']"),
)
USER_COLUMNS = tuple(n for n, _ in USER_LEAVES)
RECORD_COLUMNS = ("partition", "offset", "position", "broker_time")


def _payload_schema(columns) -> StructType:
    """Profile payload schema holding only the user fields ``columns`` read.

    Array elements keep their count whatever fields are kept, so rows are
    unchanged; unread fields (credentials, pictures, unused maps) are never
    converted.
    """
    leaves = dict(USER_LEAVES) | {n: p for n, p in PROFILE_DOCUMENT_FIELDS}
    tops = {leaves[c].split(".")[0].split("[")[0] for c in columns}
    user = StructType([f for f in PROFILE_USER.fields if f.name in tops])
    return StructType([StructField("results", ArrayType(user))])


def _leaf(path: str):
    if "[" in path:
        field, key = path.split("[", 1)
        return F.col(f"u.{field}").getItem(key.strip("]'"))
    return F.col(f"u.{path}")


def profile_users(envelopes: DataFrame, columns=USER_COLUMNS, distinct: bool = True) -> DataFrame:
    """One row per element of ``results`` of each record.

    Null, empty or missing arrays and unparseable payloads give no rows; an
    element that is null or no object gives one row of nulls. Numbers declared as text keep
    their JSON text. Secrets in ``login`` are parsed but never selected.
    Copies of a record are removed after flattening, on
    (partition, offset, position), so only the selected fields are shuffled.
    """
    leaves = dict(USER_LEAVES) | {n: p for n, p in PROFILE_DOCUMENT_FIELDS}
    text = value_text(F.col("value"))
    schema = _payload_schema(columns)
    user = schema["results"].dataType.elementType
    # One element that is no object fails the typed array; then each is parsed by itself.
    each = F.transform(F.from_json(text, "results array<string>")["results"],
                       lambda element: F.from_json(element, user))
    parsed = envelopes.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.when(is_json_object(text), F.coalesce(F.from_json(text, schema)["results"], each))
        .alias("results"))
    users = parsed.select("partition", "offset", "broker_time",
                          F.posexplode("results").alias("position", "u"))
    out = users.select(*RECORD_COLUMNS, *[_leaf(leaves[c]).alias(c) for c in columns])
    return out.dropDuplicates(["partition", "offset", "position"]) if distinct else out
