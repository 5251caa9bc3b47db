"""Brute-force checks of the remaining click and profile reports."""

import datetime as dt
import math
from collections import Counter, defaultdict

from brute import (click_events, index_after_upsert, path_of, profile_users, rows,
                   session_rows)
from clickflow.plans import clicks, profiles


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(got, want):
    norm = lambda rs: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                              for r in rs), key=_key)
    assert norm(got) == norm(want)


def _minute(t):
    return t.replace(second=0, microsecond=0)


def test_window_counts_and_anomalies(spark, tables):
    c = Counter((_minute(e["timestamp"]), e["user_id"]) for e in click_events(tables)
                if e["action"] == "click" and e["timestamp"] is not None)
    want = [(w, w + dt.timedelta(minutes=1), u, n) for (w, u), n in c.items()]
    _same(_rows(clicks.click_window_counts(spark, tables)), want)
    _same(_rows(clicks.click_rate_anomalies(spark, tables)),
          [(u, w, n) for (w, u), n in c.items() if u is not None and n >= 20])


def test_sliding_views(spark, tables):
    c = Counter()
    for e in click_events(tables):
        if e["action"] == "view" and e["timestamp"] and e["page_url"] is not None:
            t = e["timestamp"]
            start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
            for s in (start, start - dt.timedelta(minutes=5)):
                c[(s, path_of(e["page_url"]))] += 1
    want = [(s, s + dt.timedelta(minutes=10), p, n) for (s, p), n in c.items()]
    _same(_rows(clicks.sliding_page_views(spark, tables)), want)


def test_dwell_and_products(spark, tables):
    events = click_events(tables)
    agg = defaultdict(list)
    for e in events:
        if e["action"] == "view" and e["page_url"] is not None and \
                e["duration_ms"] is not None and e["duration_ms"] >= 0:
            agg[path_of(e["page_url"])].append(e["duration_ms"])
    want = [(p, len(v), sum(v), sum(v) / len(v), min(v), max(v)) for p, v in agg.items()]
    _same(_rows(clicks.page_dwell_stats(spark, tables)), want)
    prod = defaultdict(lambda: [0, 0, 0])
    for e in events:
        u = e["page_url"]
        if e["timestamp"] and u is not None and u.startswith("/product/"):
            k = (e["timestamp"].date(), u[len("/product/"):].split("?", 1)[0])
            prod[k][0] += e["action"] == "view"
            prod[k][1] += e["action"] == "click"
            prod[k][2] += 1
    _same(_rows(clicks.product_views_daily(spark, tables)),
          [(d, p, *v) for (d, p), v in prod.items()])


def test_user_joins(spark, tables):
    events = click_events(tables)
    users = {r["user_id"]: r for r in rows(tables, "site_users")}
    by = defaultdict(lambda: [0, set()])
    for e in events:
        if e["action"] == "click" and e["timestamp"] is not None:
            u = users.get(e["user_id"]) if e["user_id"] is not None else None
            k = (e["timestamp"].date(), u["country"] if u else None, u["plan"] if u else None)
            by[k][0] += 1
            if e["user_id"] is not None:
                by[k][1].add(e["user_id"])
    _same(_rows(clicks.clicks_by_country_plan_daily(spark, tables)),
          [(*k, n, len(s)) for k, (n, s) in by.items()])
    share = defaultdict(lambda: [0, 0])
    for e in events:
        if e["timestamp"] is not None:
            u = users.get(e["user_id"]) if e["user_id"] is not None else None
            share[e["timestamp"].date()][0] += 1
            share[e["timestamp"].date()][1] += bool(u and u["is_bot"])
    _same(_rows(clicks.bot_traffic_share_daily(spark, tables)),
          [(d, n, b, b / n) for d, (n, b) in share.items()])


def test_first_last_seen_and_dau(spark, tables):
    events = click_events(tables)
    per = defaultdict(list)
    for e in events:
        if e["user_id"] is not None:
            per[e["user_id"]].append(e)
    want = []
    for u, es in per.items():
        ts = [e["timestamp"] for e in es if e["timestamp"] is not None]
        want.append((u, min(ts) if ts else None, max(ts) if ts else None, len(es),
                     sum(e["action"] == "click" for e in es)))
    _same(_rows(clicks.user_first_last_seen(spark, tables)), want)
    dau = defaultdict(set)
    for e in events:
        if e["user_id"] is not None and e["timestamp"] is not None:
            dau[e["timestamp"].date()].add(e["user_id"])
    _same(_rows(clicks.daily_active_users(spark, tables)), [(d, len(s)) for d, s in dau.items()])
    approx = dict(_rows(clicks.daily_active_users_approx(spark, tables)))
    assert set(approx) == set(dau)
    for d, s in dau.items():
        assert abs(approx[d] - len(s)) <= 0.05 * len(s)


def test_quantiles_within_rank_bounds(spark, tables):
    by = defaultdict(list)
    for e in click_events(tables):
        u = e["page_url"]
        if e["action"] == "view" and u is not None and e["duration_ms"] is not None \
                and e["duration_ms"] >= 0 and u.startswith("/"):
            by[u[1:].split("/", 1)[0].split("?", 1)[0]].append(e["duration_ms"])
    got = {r[0]: r for r in _rows(clicks.page_duration_quantiles_approx(spark, tables))}
    assert set(got) == set(by)
    for sec, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[sec][1] == n
        for q, v in zip((0.5, 0.9, 0.99), got[sec][2:]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_session_rollups(spark, tables):
    events = click_events(tables)
    sess = session_rows(events)
    bounce = defaultdict(lambda: [0, 0])
    for s in sess:
        k = path_of(s[6]) if s[6] is not None else None
        bounce[k][0] += 1
        bounce[k][1] += s[3] == 1
    _same(_rows(clicks.landing_page_bounce_rate(spark, tables)),
          [(k, n, b, b / n) for k, (n, b) in bounce.items()])
    users = {r["user_id"]: r["plan"] for r in rows(tables, "site_users")}
    daily = defaultdict(lambda: [set(), 0, 0])
    for e in events:
        if e["user_id"] is not None and e["timestamp"] is not None:
            k = (e["timestamp"].date(), users.get(e["user_id"]))
            daily[k][0].add(e["user_id"])
            daily[k][1] += 1
    for s in sess:
        daily[(s[1].date(), users.get(s[0]))][2] += 1
    _same(_rows(clicks.plan_engagement_daily(spark, tables)),
          [(d, p, len(u), n, k, n / len(u), k / len(u)) for (d, p), (u, n, k) in daily.items()])


def test_profile_reports(spark, tables):
    users = profile_users(tables)
    fields = ("gender", "email", "nationality", "phone", "first_name", "last_name",
              "timezone_desc", "city", "country")
    n = len(users)
    missing = {f: sum(1 for u in users if u[f] is None or u[f].strip() == "") for f in fields}
    _same(_rows(profiles.profile_field_completeness(spark, tables)),
          [(f, n, m, m / n) for f, m in missing.items()])
    variants = defaultdict(set)
    for u in users:
        if u["email"] is not None and u["email"].strip().lower():
            variants[u["email"].strip().lower()].add(u["email"])
    got = {r[0]: (r[1], list(r[2])) for r in _rows(profiles.profile_email_variants(spark, tables))}
    assert got == {k: (len(v), sorted(v)) for k, v in variants.items() if len(v) >= 2}
    best = {}
    for u in users:
        if u["email"]:
            k = (u["broker_time"], u["partition"], u["offset"], u["position"])
            if u["email"] not in best or k > best[u["email"]][0]:
                best[u["email"]] = (k, u)
    bands = Counter()
    for _, u in best.values():
        a = u["age"]
        if a is not None and a.lstrip("-").isdigit():
            bands[(u["gender"], int(a) // 10 * 10)] += 1
    _same(_rows(profiles.profile_age_bands(spark, tables)),
          [(g, b, c) for (g, b), c in bands.items()])
    index = index_after_upsert(tables)
    _same(_rows(profiles.profile_nationality_counts(spark, tables)),
          list(Counter(r[3] for r in index).items()))
    emails = {u["email"] for u in users if u["email"] is not None}
    end = dt.datetime(2025, 12, 8)
    docs = [d for d in rows(tables, "profile_docs") if d["index_name"] == "user_profiles"]
    from brute import naive
    want = [(d["doc_id"], d["email"], naive(d["indexed_at"]),
             None if d["indexed_at"] is None
             else (end - naive(d["indexed_at"])) // dt.timedelta(days=1))
            for d in docs if d["doc_id"] not in emails]
    _same(_rows(profiles.index_stale_documents(spark, tables)), want)
    groups = defaultdict(list)
    for d in rows(tables, "profile_docs"):
        if d["index_name"].startswith("user_profiles") and d["email"] is not None \
                and d["email"].strip().lower():
            groups[d["email"].strip().lower()].append(d)
    want = []
    for e, ds in groups.items():
        if len(ds) >= 2:
            latest = sorted(ds, key=lambda d: (-(naive(d["indexed_at"]).timestamp()
                                                 if d["indexed_at"] else -1e18),
                                               d["index_name"]))[0]["index_name"]
            want.append((e, len(ds), sorted({d["index_name"] for d in ds}), latest))
    got = [(a, b, list(c), d) for a, b, c, d in
           _rows(profiles.profile_cross_index_duplicates(spark, tables))]
    _same(got, want)
