"""Buyer scores, trending products and repaired counts against plain versions."""

import datetime as dt
from collections import Counter, defaultdict

from brute import click_events, commit_ranges
from clickflow.operators.topics import repaired_click_counts
from clickflow.plans import clicks

HOUR = dt.timedelta(hours=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_buyer_loyalty_scores(spark, tables):
    first = {}
    for e in sorted(click_events(tables), key=lambda e: (e["broker_time"], e["partition"], e["offset"])):
        first.setdefault(e["event_id"] or (e["partition"], e["offset"]), e)
    bought = defaultdict(list)
    for e in first.values():
        if e["action"] == "purchase" and e["user_id"] is not None and e["timestamp"]:
            bought[e["user_id"]].append(e["timestamp"])
    last, times = {u: max(t) for u, t in bought.items()}, {u: len(t) for u, t in bought.items()}

    def score(values, u):
        return 1 + 5 * sum(v < values[u] for v in values.values()) // len(values)

    assert rows(clicks.buyer_loyalty_scores(spark, tables)) == sorted(
        ((u, last[u], times[u], score(last, u), score(times, u)) for u in bought), key=str)


def test_trending_products_hourly(spark, tables):
    users = defaultdict(set)
    for e in click_events(tables):
        if e["user_id"] is not None and e["timestamp"] and (e["page_url"] or "").startswith("/product/"):
            hour = e["timestamp"].replace(minute=0, second=0, microsecond=0)
            users[hour, e["page_url"][9:].split("?")[0]].add(e["user_id"])
    hours = defaultdict(list)
    for (hour, product), seen in users.items():
        before = sum(len(users.get((hour - k * HOUR, product), ())) for k in range(1, 25))
        if 24 * len(seen) > before:
            hours[hour].append((before - 24 * len(seen), product, len(seen), before))
    want = [(hour, rank, product, n, before) for hour, found in hours.items()
            for rank, (_, product, n, before) in enumerate(sorted(found)[:10], 1)]
    assert rows(clicks.trending_products_hourly(spark, tables)) == sorted(want, key=str)


def test_click_counts_repair(spark, tables):
    events = [e for e in click_events(tables) if e["action"] == "click"]
    counted, total = Counter(), Counter()
    ranges = defaultdict(list)
    for _, group, topic, partition, start, end, _, _ in commit_ranges(tables):
        if topic == "web_clicks":
            ranges[group].append((partition, start, end))
    for group, held in ranges.items():
        for e in events:
            if reads := sum(p == e["partition"] and a <= e["offset"] < b for p, a, b in held):
                counted[group, e["user_id"]] += reads
                total[group, e["user_id"]] += 1
    want = sorted(((*k, counted[k], total[k], counted[k] - total[k]) for k in counted), key=str)
    assert rows(clicks.click_counts_repair(spark, tables)) == want


def test_repair_counts_what_was_read_again(spark):
    commits = spark.createDataFrame(
        [(i, "g", "t", 0, offset, dt.datetime(2025, 12, 1, 0, i)) for i, offset in enumerate([5, 2, 2, 7])],
        "commit_id long, group_id string, topic string, partition int, next_offset long, committed_at timestamp")
    made = spark.createDataFrame([(0, o, o % 2) for o in range(9)], "partition int, offset long, user_id int")
    assert rows(repaired_click_counts(commits, made, block=2)) == [("g", 0, 6, 4, 2), ("g", 1, 4, 3, 1)]
