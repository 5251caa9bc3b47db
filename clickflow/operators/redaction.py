"""Takes credentials out of profile payloads and leaves all else as it is."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

# Members of a user's login object that must not be passed on.
CREDENTIALS = ("password", "salt", "md5", "sha1", "sha256")


class Members(dict):
    """A JSON object as the list of its members, repeated names included."""

    def __init__(self, members: list[tuple[str, Any]]) -> None:
        super().__init__(members)
        self.members = members

    def items(self):
        return self.members

    def without(self, names: tuple[str, ...]) -> int:
        """Remove members by name; returns how many there were."""
        kept = [m for m in self.members if m[0] not in names]
        gone = len(self.members) - len(kept)
        self.clear()
        self.__init__(kept)
        return gone


def redact_payload(value: bytes | None, mark: str) -> tuple[bytes | None, int | None]:
    """A profile payload without its users' credentials, and how many it held.

    Both are None unless the value is one JSON object in valid UTF-8. Numbers
    pass through as text behind ``mark``, a string that occurs in no payload,
    so that none loses a digit.
    """
    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def number(text: str) -> str:
        return mark + text

    try:
        payload = json.loads((value or b"").decode("utf-8"), object_pairs_hook=Members, parse_int=number,
                             parse_float=number, parse_constant=refuse)
        if not isinstance(payload, Members):
            return None, None
        users = [user for name, found in payload.items() if name == "results" and isinstance(found, list)
                 for user in found if isinstance(user, Members)]
        removed = sum(login.without(CREDENTIALS) for user in users for name, login in user.items()
                      if name == "login" and isinstance(login, Members))
        text = json.dumps(payload, separators=(",", ":"))
    except (ValueError, RecursionError):
        return None, None
    return re.sub(f'"{mark}([^"]*)"', r"\1", text).encode(), removed


def without_credentials(envelopes: DataFrame) -> DataFrame:
    """Profile messages with redacted payloads and the number ``removed`` from each.

    A payload that cannot be read as a JSON object might still hold
    credentials, so its value becomes null. Payloads have no fixed schema, which
    is why they are rewritten in Python and not through a declared one.
    """
    mark = uuid.uuid4().hex

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [redact_payload(v, mark) for v in batch["value"].to_pylist()]
            made = {"value": pa.array([v for v, _ in done], pa.binary()),
                    "removed": pa.array([n for _, n in done], pa.int32())}
            columns = dict(zip(batch.schema.names, batch.columns)) | made
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = ", ".join(f"`{c}` {kind}" for c, kind in envelopes.dtypes if c != "removed")
    return envelopes.drop("removed").mapInArrow(redacted, f"{schema}, removed int")
