"""Payloads that look like JSON objects but are not, and values out of range. All made up."""

from datetime import datetime

import pytest

from clickflow.functions.clicks import parse_clicks
from clickflow.functions.profiles import profile_users
from clickflow.operators.graph import connected_components
from clickflow.operators.profiles import age_bands
from clickflow.operators.quality import (
    click_quarantine, profile_field_inventory, profile_payload_validation,
)

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
          "timestampType int")


def envelopes(spark, *values):
    return spark.createDataFrame([(None, v.encode(), "t", 0, i, datetime(2025, 12, 1), 0)
                                  for i, v in enumerate(values)], SCHEMA)


@pytest.mark.parametrize("text, user", [
    ('{"user_id": 1} junk}', None), ('{"user_id": 1}, {"user_id": 2}', None), ('{"user_id": 1}', 1),
    ('{"user_id": 1, "x": {"y": 2}}', 1), (' {"user_id": 1, "x": "}"} \n', 1)])
def test_one_complete_object(spark, text, user):
    rows = envelopes(spark, text)
    assert parse_clicks(rows, ("user_id",)).first()["user_id"] == user
    assert [r["reason"] for r in click_quarantine(rows).collect()] == ["not_object"] * (user is None)


def test_event_time_beyond_range_is_null(spark):
    rows = envelopes(spark, '{"timestamp": 1764547200000000}', '{"timestamp": 1' + "0" * 31 + "}",
                     '{"timestamp": 1764547200}')
    got = [r["t"] for r in parse_clicks(rows, ("timestamp",)).orderBy("offset")
           .selectExpr("timestamp is not null as t").collect()]
    assert got == [False, False, True]


def test_elements_that_are_no_users(spark):
    rows = envelopes(spark, '{"results": [5, {"email": "a"}]}', '{"results": "x"}', '{"results": []}')
    assert [(r["position"], r["email"]) for r in profile_users(rows, ("email",))
            .orderBy("position").collect()] == [(0, None), (1, "a")]
    assert [r["status"] for r in profile_payload_validation(rows).orderBy("offset").collect()] == [
        "ok", "no_results", "empty"]


def test_ages_beyond_range_are_left_out(spark):
    rows = envelopes(spark, '{"results": [{"email": "a", "gender": "f", "dob": {"age": 99999999999}},'
                            '{"email": "b", "gender": "f", "dob": {"age": 34}}]}')
    users = profile_users(rows, ("email", "gender", "age"))
    assert [tuple(r) for r in age_bands(users).collect()] == [("f", 30, 1)]


def test_deep_objects_and_long_chains(spark):
    deep = '{"a": ' * 20 + "1" + "}" * 20
    rows = envelopes(spark, '{"results": [%s]}' % deep)
    assert profile_field_inventory(rows, [], []).count() == 20
    chain = spark.createDataFrame([(u, d) for u in range(400) for d in (u, u + 1)], "u long, d long")
    assert {r["component"] for r in connected_components(chain, "u", "d").collect()} == {0}
