import datetime as dt

from brute import (click_counts, click_events, path_of, quarantine, session_rows,
                   transitions)
from clickflow.plans import clicks


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_parse_matches_definition(spark, tables):
    got = sorted(_rows(clicks.click_events_parse(spark, tables)))
    want = sorted((e["partition"], e["offset"], e["broker_time"], e["user_id"], e["timestamp"],
                   e["page_url"], e["action"], e["duration_ms"]) for e in click_events(tables))
    assert got == want


def test_quarantine_reasons(spark, tables):
    got = sorted(_rows(clicks.click_quarantine(spark, tables),
                       ["partition", "offset", "reason", "raw"]))
    assert got == quarantine(tables)


def test_replay_counts(spark, tables):
    got = sorted(_rows(clicks.click_counts_replay(spark, tables)),
                 key=lambda kv: (kv[0] is None, kv[0] or 0))
    assert got == click_counts(click_events(tables))


def test_sessions_match_sequential_scan(spark, tables):
    got = sorted(_rows(clicks.user_sessions(spark, tables)), key=lambda r: (r[0], r[1]))
    assert got == session_rows(click_events(tables))


def test_transitions_match_sequential_scan(spark, tables):
    got = sorted(_rows(clicks.page_transition_counts(spark, tables)))
    assert got == transitions(click_events(tables))


def test_funnel_counts_distinct_users(spark, tables):
    events = [e for e in click_events(tables)
              if e["user_id"] is not None and e["timestamp"] is not None]
    want = {}
    for e in events:
        d = e["timestamp"].date()
        want.setdefault(d, {a: set() for a in ("view", "click", "add_to_cart", "purchase")})
        if e["action"] in want[d]:
            want[d][e["action"]].add(e["user_id"])
    want = sorted((d, *(len(v[a]) for a in ("view", "click", "add_to_cart", "purchase")))
                  for d, v in want.items())
    assert sorted(_rows(clicks.action_funnel_daily(spark, tables))) == want


def test_top_pages_per_hour(spark, tables):
    from collections import Counter
    c = Counter()
    for e in click_events(tables):
        if e["action"] == "click" and e["timestamp"] and e["page_url"] is not None:
            c[(e["timestamp"].replace(minute=0, second=0, microsecond=0),
               path_of(e["page_url"]))] += 1
    by_hour = {}
    for (h, p), n in c.items():
        by_hour.setdefault(h, []).append((-n, p.encode("utf-8"), p, n))
    want = []
    for h, items in by_hour.items():
        for rank, (_, _, p, n) in enumerate(sorted(items)[:10], 1):
            want.append((h, rank, p, n))
    assert sorted(_rows(clicks.page_top_k_hourly(spark, tables))) == sorted(want)


def test_hourly_rollup_levels(spark, tables):
    got = _rows(clicks.click_events_hourly_rollup(spark, tables))
    events = [e for e in click_events(tables) if e["timestamp"] is not None]
    total = [r for r in got if r[0] == 3]
    assert total == [(3, None, None, None, len(events))]
    level0 = sum(r[4] for r in got if r[0] == 0)
    assert level0 == len(events)
    days = {e["timestamp"].date() for e in events}
    assert {r[1] for r in got if r[0] == 2} == days


def test_lateness_profile_counts(spark, tables):
    got = _rows(clicks.event_lateness_profile(spark, tables))
    events = click_events(tables)
    assert sum(r[2] for r in got) == len(events)
    assert sum(r[3] for r in got) == sum(1 for e in events if e["timestamp"] is None)
    late = sum(1 for e in events if e["timestamp"] is not None
               and e["broker_time"] - e["timestamp"] > dt.timedelta(minutes=1))
    assert sum(r[4] for r in got) == late


def test_wrong_json_types_read_as_null(spark):
    import json

    from clickflow.functions.clicks import parse_clicks
    # Made up for the test: payloads with wrong or edge-case field types.
    payloads = [
        {"user_id": 5, "page_url": 12, "action": True, "duration_ms": -3},
        {"user_id": "5", "page_url": {"p": "/a"}, "action": "click", "duration_ms": "7"},
        {"user_id": 2147483647, "page_url": "/café", "action": None, "duration_ms": 1.5},
        {"user_id": 2147483648, "page_url": ["/a"], "timestamp": 1764547546},
        {"User_Id": 9, "action": " click", "timestamp": "2025-12-01 00:27:45+01:00"},
    ]
    env = spark.createDataFrame(
        [(bytearray(json.dumps(p).encode()), i) for i, p in enumerate(payloads)],
        "value binary, offset bigint").selectExpr(
        "value", "0 AS partition", "offset", "current_timestamp() AS timestamp")
    got = {r["offset"]: r for r in parse_clicks(
        env, ("user_id", "timestamp", "page_url", "action", "duration_ms")).collect()}
    assert (got[0].user_id, got[0].page_url, got[0].action, got[0].duration_ms) == \
        (5, None, None, -3)
    assert (got[1].user_id, got[1].page_url, got[1].action, got[1].duration_ms) == \
        (None, None, "click", None)
    assert (got[2].user_id, got[2].page_url, got[2].duration_ms) == (2147483647, "/café", None)
    assert (got[3].user_id, got[3].page_url) == (None, None)
    assert str(got[3].timestamp) == "2025-12-01 00:05:46"
    assert (got[4].user_id, got[4].action) == (None, " click")
    assert str(got[4].timestamp) == "2025-11-30 23:27:45"


def test_event_time_forms(spark):
    import json

    from clickflow.functions.clicks import parse_clicks
    # Made up for the test: event times in accepted and rejected forms.
    forms = {
        "2025-12-01T00:12:28.658840": "2025-12-01 00:12:28.658840",
        "2025-12-01T00:06:14.501Z": "2025-12-01 00:06:14.501000",
        "2025-12-01T00:21:49.863774+00:00": "2025-12-01 00:21:49.863774",
        "2025-12-01 00:27:45": "2025-12-01 00:27:45",
        "2025-12-01T01:00:00-02:30": "2025-12-01 03:30:00",
        "2025-12-01": None,
        "2025-12-01T00:21": None,
        "2025-12-01T00:21:49.1234567": None,
        "not-a-time": None,
        1764547546: "2025-12-01 00:05:46",
        True: None,
    }
    env = spark.createDataFrame(
        [(bytearray(json.dumps({"timestamp": k}).encode()), i) for i, k in enumerate(forms)],
        "value binary, offset bigint").selectExpr(
        "value", "0 AS partition", "offset", "current_timestamp() AS timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["offset"]: r["timestamp"] for r in parse_clicks(env, ("timestamp",)).collect()}
    for i, want in enumerate(forms.values()):
        value = got[i]
        shown = None if value is None else value.strftime(
            "%Y-%m-%d %H:%M:%S.%f" if value.microsecond else "%Y-%m-%d %H:%M:%S")
        assert shown == want, (list(forms)[i], shown)
