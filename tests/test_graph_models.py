import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from brute import click_events, path_of, transitions
from clickflow.plans import clicks


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_components_match_union_find(spark, tables):
    events = [e for e in click_events(tables)
              if e["user_id"] is not None and e["device_id"] is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_device = defaultdict(set)
    for e in events:
        by_device[e["device_id"]].add(e["user_id"])
        find(e["user_id"])
    for users in by_device.values():
        users = sorted(users)
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    devices = Counter()
    for u, d in {(e["user_id"], e["device_id"]) for e in events}:
        devices[u] += 1
    want = sorted((u, min(m), devices[u], len(m)) for m in members.values() for u in m)
    assert sorted(_rows(clicks.device_identity_stitching(spark, tables))) == want


def test_pagerank_matches_dense_power_iteration(spark, tables):
    edges = [(a, b, n) for a, b, n in transitions(click_events(tables)) if a != b]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = Counter()
    for a, _, w in edges:
        out[a] += w
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w / out[a]
    dangling = np.array([out[p] == 0 for p in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    got = dict(_rows(clicks.page_rank_transitions(spark, tables)))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in nodes:
        assert abs(got[p] - r[ix[p]]) < 1e-9


def test_heavy_hitters_bounds(spark, tables):
    c = Counter(path_of(e["page_url"]) for e in click_events(tables)
                if e["action"] == "click" and e["page_url"] is not None)
    total = sum(c.values())
    got = dict(_rows(clicks.page_heavy_hitters_approx(spark, tables)))
    for p, n in c.items():
        if n > 0.01 * total:
            assert p in got
        if n < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - c[p]) <= 0.001 * total


def test_bot_scores_rank_held_out_users(spark, data_dir):
    import pyarrow.parquet as pq
    root = os.path.join(data_dir, "sf0.1")
    labels = {r["user_id"]: r["is_bot"] for r in
              pq.read_table(f"{root}/site_users.parquet").to_pylist()}
    scores = dict(_rows(clicks.bot_account_scoring(spark, root)))
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    held = [(scores[u], labels[u]) for u in scores if u in labels and u % 5 == 0]
    pos = [s for s, b in held if b]
    neg = [s for s, b in held if not b]
    if len(pos) < 5 or len(neg) < 5:
        pytest.skip("too few held-out users of one label")
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85
