"""Reports over several visits, against plain versions that look at every pair of events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brute import click_events, sessions
from clickflow.operators.journeys import ordered_funnel, purchase_attribution
from clickflow.operators.ordered import time_bucket, with_latest
from clickflow.operators.related import related_products
from clickflow.operators.sessions import concurrent_peak_hourly
from clickflow.plans import clicks

DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)
START = dt.datetime(2025, 12, 1, 22)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def known(events):
    return [e for e in events if e["user_id"] is not None and e["timestamp"] is not None]


def site(referrer):
    if not referrer or "://" not in referrer:
        return None
    rest = referrer.split("://", 1)[1]
    return min((rest.split(c, 1)[0] for c in "/?#"), key=len).lower() or None


def attribution(events):
    out = []
    for e in known(events):
        if e["action"] == "purchase":
            visits = [(v["timestamp"], v["partition"], v["offset"], site(v["referrer"]))
                      for v in events if v["user_id"] == e["user_id"] and v["action"] != "purchase"
                      and v["timestamp"] and v["timestamp"] <= e["timestamp"] and site(v["referrer"])]
            best = max(visits, default=(None, None, None, None))
            out.append((e["partition"], e["offset"], e["user_id"], e["timestamp"], best[3], best[0]))
    return sorted(out, key=str)


def test_purchase_attribution(spark, tables):
    first = {}
    for e in sorted(click_events(tables), key=lambda e: (e["broker_time"], e["partition"], e["offset"])):
        first.setdefault(e["event_id"] or (e["partition"], e["offset"]), e)
    want = attribution(list(first.values()))
    assert rows(clicks.purchase_attribution(spark, tables)) == want
    assert len({w[4] for w in want}) > 1


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up events of three users at few distinct times, so that many coincide."""
    rng = random.Random(1)
    sites = ["https://News.example/a?b", "app://mail.example#x", "/home", "http://", None, "x://y?z"]
    made = [dict(partition=i % 3, offset=i // 3, user_id=rng.choice([1, 1, 1, 1, 2, 3]),
                 timestamp=START + HOUR * rng.choice([0, 0.5, 1, 1.5, 2, 3, 20, 26, 26.5, 27, 49, 50]),
                 action=rng.choice(["view", "add_to_cart", "purchase", "click", None]),
                 referrer=rng.choice(sites)) for i in range(150)]
    return made, spark.createDataFrame(
        [tuple(e.values()) for e in made],
        "partition int, offset long, user_id int, timestamp timestamp, action string, referrer string")


def test_attribution_with_ties_and_small_buckets(busy):
    events, df = busy
    assert rows(purchase_attribution(df)) == rows(purchase_attribution(df, 60_000_000)) == attribution(events)


def funnel(events):
    by = defaultdict(lambda: defaultdict(list))
    for e in known(events):
        by[e["user_id"]][e["action"]].append(e["timestamp"])
    out = defaultdict(lambda: [0, 0, 0])
    for steps in by.values():
        for day in {v.date() for v in steps["view"]}:
            views = [v for v in steps["view"] if v.date() == day]
            carts = [(v, c) for v in views for c in steps["add_to_cart"] if v < c <= v + DAY]
            bought = any(c < p <= v + DAY for v in views for c in steps["add_to_cart"] if v < c
                         for p in steps["purchase"])
            for i, reached in enumerate((True, bool(carts), bought)):
                out[day][i] += reached
    return sorted(((d, v, c, b, b / v) for d, (v, c, b) in out.items()), key=str)


def test_ordered_funnel(spark, tables, busy):
    assert rows(clicks.ordered_funnel_conversion(spark, tables)) == funnel(click_events(tables))
    for seed in range(5):
        rng = random.Random(seed)
        some = [e for e in busy[0] if rng.random() < 0.08 + seed / 25]
        picked = busy[1].where(F.struct("partition", "offset").isin(
            *[F.struct(F.lit(e["partition"]), F.lit(e["offset"]).cast("long")) for e in some]))
        assert rows(ordered_funnel(picked)) == funnel(some), seed


def test_retention(spark, tables):
    days = defaultdict(set)
    for e in known(click_events(tables)):
        days[e["user_id"]].add(e["timestamp"].date())
    cohorts = Counter(min(d) for d in days.values())
    active = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    want = [(d, n, cohorts[d], a, a / cohorts[d]) for (d, n), a in active.items()]
    assert rows(clicks.user_retention_cohorts(spark, tables)) == sorted(want, key=str)


def ranked(baskets, top):
    held = Counter(p for b in baskets for p in b)
    both = Counter((a, b) for basket in baskets for a in basket for b in basket if a != b)
    out = []
    for p in held:
        near = sorted((-n / (held[p] + held[q] - n), q, n) for (a, q), n in both.items() if a == p)
        out += [(p, i + 1, q, n, -s) for i, (s, q, n) in enumerate(near[:top])]
    return sorted(out, key=str)


def slug(url):
    return url[len("/product/"):].split("?", 1)[0]


def test_related_products(spark, tables):
    baskets = [{slug(e["page_url"]) for e in events if (e["page_url"] or "").startswith("/product/")}
               for _, events in sessions(click_events(tables))]
    got = rows(clicks.related_products(spark, tables))
    assert got == ranked(baskets, 10) and got


def test_long_sessions_are_paired_in_blocks(spark):
    rng = random.Random(2)
    baskets = [{f"p{i}" for i in rng.sample(range(40), n)} for n in (1, 2, 5, 20, 38)]
    products = spark.createDataFrame([(i, START, p) for i, b in enumerate(baskets) for p in b],
                                     "user_id int, session_start timestamp, product string")
    for block in (3, 1000):
        assert rows(related_products(products, top=4, block=block)) == ranked(baskets, 4)


def peaks(spans):
    out = []
    hour = min(s for s, _ in spans).replace(minute=0, second=0, microsecond=0)
    while hour < max(e for _, e in spans):
        moments = {hour} | {t for span in spans for t in span if hour <= t < hour + HOUR}
        n, at = max(((sum(s <= t < e for s, e in spans), -t.timestamp(), t) for t in moments))[::2]
        out += [(hour, n, at)] if n else []
        hour += HOUR
    return sorted(out, key=str)


def test_concurrent_sessions(spark, tables):
    spans = [(events[0]["timestamp"], events[-1]["timestamp"] + HOUR / 2)
             for _, events in sessions(click_events(tables))]
    assert rows(clicks.concurrent_sessions_peak(spark, tables)) == peaks(spans)
    rng = random.Random(3)
    for count in (1, 3, 40):
        spans = [(s := START + HOUR * rng.choice([0, 0.25, 1, 1.5, 7]), s + HOUR * rng.choice([0.5, 0.75, 3, 4]))
                 for _ in range(count)]
        df = spark.createDataFrame(spans, "session_start timestamp, session_end timestamp")
        assert rows(concurrent_peak_hourly(df)) == peaks(spans)


def test_latest_value_crosses_buckets(spark):
    made = [("a", i, i if i % 7 == 3 else None) for i in range(40)] + [("b", 1, None), (None, 1, 5)]
    df = spark.createDataFrame(made, "k string, t int, v int")
    got = with_latest(df, ["k"], ["t"], F.floor(F.col("t") / 5), F.col("v"), "latest")
    want = {("a", i): (i - 3) // 7 * 7 + 3 if i >= 3 else None for i in range(40)} | {("b", 1): None}
    assert {(r.k, r.t): r.latest for r in got.where("k is not null").collect()} == want
