from collections import Counter, defaultdict

from brute import (click_events, click_field_inventory, distinct_records, flattened_users,
                   naive, rows, validation)
from clickflow.functions.urls import normalize_term
from clickflow.plans import clicks, profiles


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_flatten_every_declared_leaf(spark, tables):
    got = sorted(_rows(profiles.profile_users_flatten(spark, tables)), key=lambda t: t[:3])
    assert got == flattened_users(tables)


def test_payload_validation_statuses(spark, tables):
    got = sorted(_rows(profiles.profile_payload_validation(spark, tables),
                       ["partition", "offset", "status", "users", "no_email"]))
    assert got == validation(tables)


def test_click_field_inventory(spark, tables):
    got = sorted((f, n, list(t)) for f, n, t, _ in
                 _rows(clicks.click_payload_field_inventory(spark, tables)))
    assert got == click_field_inventory(tables)


def test_search_term_normalisation():
    assert normalize_term("caf%C3%A9+Noir") == "café noir"
    assert normalize_term("  CAFÉ   noir ") == "café noir"
    assert normalize_term("%zz+x") == "%zz x"
    assert normalize_term("+") == ""


def test_search_terms_counts(spark, tables):
    c = Counter()
    for e in click_events(tables):
        url = e["page_url"]
        if e["timestamp"] is None or url is None or not url.startswith("/search?q="):
            continue
        term = normalize_term(url[len("/search?q="):].split("&", 1)[0])
        if term:
            c[(e["timestamp"].date(), term)] += 1
    want = sorted((d, t, n) for (d, t), n in c.items())
    assert sorted(_rows(clicks.search_terms_daily(spark, tables))) == want


def test_dedupe_keeps_earliest_copy(spark, tables):
    best, unkeyed = {}, []
    for e in click_events(tables):
        k = (e["broker_time"], e["partition"], e["offset"])
        if e["event_id"] is None:
            unkeyed.append((e["partition"], e["offset"]))
        elif e["event_id"] not in best or k < best[e["event_id"]]:
            best[e["event_id"]] = k
    want = sorted([(p, o) for _, p, o in best.values()] + unkeyed)
    got = sorted(_rows(clicks.click_events_deduped(spark, tables), ["partition", "offset"]))
    assert got == want


def test_duplicate_payloads(spark, tables):
    import hashlib
    groups = defaultdict(list)
    for r in distinct_records(rows(tables, "click_messages")):
        if r["value"]:
            groups[bytes(r["value"])].append(r)
    want = []
    for v, rs in groups.items():
        if len(rs) >= 2:
            times = [naive(r["timestamp"]) for r in rs]
            spread = (max(times) - min(times)) // __import__("datetime").timedelta(milliseconds=1)
            want.append((hashlib.sha256(v).hexdigest(), len(rs), len({r["partition"] for r in rs}),
                         min(times), max(times), spread))
    assert sorted(_rows(clicks.duplicate_message_report(spark, tables))) == sorted(want)


def test_profile_field_inventory(spark, tables):
    from brute import profile_field_inventory
    got = sorted((p, n, list(t)) for p, n, t, _ in
                 _rows(profiles.profile_payload_field_inventory(spark, tables)))
    assert got == profile_field_inventory(tables)
    declared = dict((p, d) for p, _, _, d in
                    _rows(profiles.profile_payload_field_inventory(spark, tables)))
    assert declared.get("email") is True and declared.get("login.password") is True
    assert declared.get("cell") is False and declared.get("location.coordinates") is False
