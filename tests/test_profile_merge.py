"""Merged person records and redacted payloads, against plain versions."""

import json
from collections import defaultdict

import pytest

from brute import PROFILE_FIELDS, naive, profile_users, rows
from clickflow.operators.redaction import CREDENTIALS, redact_payload
from clickflow.plans import profiles


def test_golden_records(spark, tables):
    versions = defaultdict(list)
    for d in rows(tables, "profile_docs"):
        if d["index_name"].startswith("user_profiles"):
            versions[(d["email"] or "").strip().lower()].append(
                ((naive(d["indexed_at"]) is not None, naive(d["indexed_at"]), 0, d["index_name"], d["doc_id"]), d))
    for u in profile_users(tables):
        versions[(u["email"] or "").strip().lower()].append(
            ((True, u["broker_time"], 1, u["partition"], u["offset"], u["position"]), u))
    versions.pop("", None)
    want = {}
    for email, found in versions.items():
        found.sort(key=lambda v: tuple((x is not None, x) for x in v[0]), reverse=True)
        fields = [next((v[f] for _, v in found if v[f] and v[f].strip()), None)
                  for f in PROFILE_FIELDS if f != "email"]
        want[email] = (*fields, len(found), max((k[1] for k, _ in found if k[1]), default=None))
    got = profiles.profile_golden_records(spark, tables)
    names = [f for f in PROFILE_FIELDS if f != "email"]
    assert got.columns == ["email", *names, "versions", "updated_at"]
    assert {r["email"]: tuple(r)[1:] for r in got.collect()} == want


def stripped(payload):
    """A parsed payload without credentials, and how many it held."""
    removed = 0
    found = payload.get("results")
    for user in found if isinstance(found, list) else []:
        login = user.get("login") if isinstance(user, dict) else None
        for name in CREDENTIALS if isinstance(login, dict) else ():
            removed += name in login
            login.pop(name, None)
    return payload, removed


def test_redacted_topic(spark, tables, tmp_path):
    want = {}
    for r in rows(tables, "profile_messages"):
        try:
            payload = json.loads(bytes(r["value"] or b"").decode("utf-8"))
        except ValueError:
            payload = None
        want[r["partition"], r["offset"]] = stripped(payload) if isinstance(payload, dict) else (None, None)
    out = str(tmp_path / "out")
    for _ in 0, 1:  # publishing again adds nothing
        got = profiles.profile_topic_redacted(spark, tables, out).collect()
        out_rows = spark.read.parquet(f"{out}/topic").collect()
    assert {(r.partition, r.offset): (r.value and json.loads(r.value), r.removed) for r in got} == want
    assert sum(n or 0 for _, n in want.values()) > 100
    readable = {k for k, (payload, _) in want.items() if payload is not None}
    assert sorted((r.partition, r.offset) for r in out_rows) == sorted(readable)
    held = spark.read.schema("partition int, offset long").parquet(f"{out}/quarantine").collect()
    assert {(r.partition, r.offset) for r in held} == set(want) - readable


# Payloads made up for the test; none holds a real credential.
@pytest.mark.parametrize("value, expected, removed", [
    ('{"results":[{"login":{"salt":null,"md5":"x","uuid":1.10}}],"n":12345678901234567890.10e-2}',
     '{"results":[{"login":{"uuid":1.10}}],"n":12345678901234567890.10e-2}', 2),
    ('{"login":{"salt":1},"results":[{"salt":2,"Login":{"salt":3},"login":[{"salt":4}]},null,5]}',
     '{"login":{"salt":1},"results":[{"salt":2,"Login":{"salt":3},"login":[{"salt":4}]},null,5]}', 0),
    ('{"a":1,"a":2,"results":[{"login":{"salt":1,"salt":2}}]}', '{"a":1,"a":2,"results":[{"login":{}}]}', 2),
    ('{"results":{"login":{"salt":1}},"t":"\\ud83d\\u0000\\"x"}',
     '{"results":{"login":{"salt":1}},"t":"\\ud83d\\u0000\\"x"}', 0),
    (' {} ', '{}', 0),
    ('[{}]', None, None), ('{} {}', None, None), ('{"a":NaN}', None, None), ('', None, None), (None, None, None),
    ('{"a":' * 200_000, None, None),
])
def test_redaction_keeps_all_else(value, expected, removed):
    done, count = redact_payload(value and value.encode(), "mark")
    assert (done and done.decode(), count) == (expected, removed)
    if done:
        assert redact_payload(done, "mark") == (done, 0)


def test_redaction_refuses_broken_bytes():
    assert redact_payload(b'{"a":"\xff"}', "mark") == (None, None)
