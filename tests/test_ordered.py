"""Skew-safe ordered operators agree with sequential scans on generated input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators.sessions import page_transitions, sessions
from clickflow.operators.topics import last_offset_as_of, offsets_below

BASE = dt.datetime(2025, 12, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up events: a few users, times in seconds around gap-sized steps so
# that gaps of exactly 30 minutes and equal timestamps occur.
event = st.tuples(st.integers(1, 3),
                  st.sampled_from([0, 1, 60, 1799, 1800, 1801, 3600, 5400, 7199, 9000]),
                  st.sampled_from(["/a", "/b?x=1", None]),
                  st.sampled_from(["click", "view", "purchase", "add_to_cart", None]))


def _events_df(spark, evs):
    rows = []
    t = 0
    for i, (user, step, url, action) in enumerate(evs):
        t += step
        rows.append((user, BASE + dt.timedelta(seconds=t), url, action, i % 2, i))
    return spark.createDataFrame(
        rows, "user_id int, timestamp timestamp, page_url string, action string, "
              "partition int, offset bigint"), rows


def _brute_sessions(rows):
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[4], r[5])):
        by_user.setdefault(r[0], []).append(r)
    out = []
    for user, evs in by_user.items():
        cur = []
        for e in evs:
            if cur and e[1] - cur[-1][1] >= dt.timedelta(minutes=30):
                out.append((user, cur))
                cur = []
            cur.append(e)
        out.append((user, cur))
    return out


@SETTINGS
@given(st.lists(event, min_size=1, max_size=30))
def test_sessions_property(spark, evs):
    df, rows = _events_df(spark, evs)
    got = sorted((r["user_id"], r["session_start"], r["events"], r["landing_page"],
                  r["distinct_pages"], r["abandoned"]) for r in sessions(df).collect())
    want = []
    for user, s in _brute_sessions(rows):
        first_cart = next((i for i, e in enumerate(s) if e[3] == "add_to_cart"), None)
        abandoned = first_cart is not None and not any(e[3] == "purchase"
                                                       for e in s[first_cart:])
        want.append((user, s[0][1], len(s), s[0][2],
                     len({e[2] for e in s if e[2] is not None}), abandoned))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=30))
def test_transitions_property(spark, evs):
    df, rows = _events_df(spark, evs)
    got = sorted(tuple(r) for r in page_transitions(df).collect())
    counts = {}
    for _, s in _brute_sessions(rows):
        paged = [e[2].split("?")[0] for e in s if e[2] is not None]
        for a, b in zip(paged, paged[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == sorted((a, b, n) for (a, b), n in counts.items())


@SETTINGS
@given(st.sets(st.integers(0, 5000), max_size=60),
       st.lists(st.integers(-5, 5100), min_size=1, max_size=10))
def test_offsets_below_property(spark, offsets, xs):
    recs = spark.createDataFrame([("t", 0, o) for o in offsets],
                                 "topic string, partition int, offset bigint")
    pts = spark.createDataFrame([(i, "t", 0, x) for i, x in enumerate(xs)],
                                "id bigint, topic string, partition int, x bigint")
    got = dict((r["id"], r["rank"]) for r in offsets_below(recs, pts, block=16).collect())
    assert got == {i: sum(1 for o in offsets if o < x) for i, x in enumerate(xs)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 50)), max_size=40),
       st.lists(st.integers(0, 420), min_size=1, max_size=8))
def test_as_of_property(spark, recs, ts):
    df = spark.createDataFrame(
        [("t", 0, o, BASE + dt.timedelta(seconds=s, microseconds=o)) for s, o in recs],
        "topic string, partition int, offset bigint, timestamp timestamp")
    pts = spark.createDataFrame([(i, "t", 0, BASE + dt.timedelta(seconds=t))
                                 for i, t in enumerate(ts)],
                                "id bigint, topic string, partition int, t timestamp")
    got = dict((r["id"], r["last_offset"]) for r in last_offset_as_of(df, pts).collect())
    want = {}
    for i, t in enumerate(ts):
        limit = BASE + dt.timedelta(seconds=t)
        cands = [o for s, o in recs if BASE + dt.timedelta(seconds=s, microseconds=o) <= limit]
        want[i] = max(cands) if cands else None
    assert got == want
