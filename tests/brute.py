"""Plain-Python models of the jobs, written from their definitions.

They read the same Parquet tables row by row and serve as brute-force
oracles for small inputs. They share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                  r"(Z|[+-]\d{2}:\d{2})?$")


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def naive(ts):
    """Arrow timestamps with zone -> naive UTC, as Spark returns them."""
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


def distinct_records(recs, keys=("partition", "offset")):
    seen, out = set(), []
    for r in recs:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def text_of(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def json_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _int(v, lo_hi):
    if isinstance(v, int) and not isinstance(v, bool) and lo_hi[0] <= v <= lo_hi[1]:
        return v
    return None


def _ts(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if not isinstance(v, str):
        return None
    m = _ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "").ljust(6, "0") or 0)
    t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def _str(v):
    return v if isinstance(v, str) else None


def parse_click(value):
    obj = json_object(text_of(value)) or {}
    return {
        "user_id": _int(obj.get("user_id"), INT32),
        "timestamp": _ts(obj.get("timestamp")),
        "page_url": _str(obj.get("page_url")),
        "action": _str(obj.get("action")),
        "duration_ms": _int(obj.get("duration_ms"), INT64),
        "event_id": _str(obj.get("event_id")),
        "device_id": _str(obj.get("device_id")),
        "referrer": _str(obj.get("referrer")),
    }


def click_events(root):
    out = []
    for r in distinct_records(rows(root, "click_messages")):
        e = parse_click(r["value"])
        e.update(partition=r["partition"], offset=r["offset"], broker_time=naive(r["timestamp"]))
        out.append(e)
    return out


def click_counts(events):
    c = Counter(e["user_id"] for e in events if e["action"] == "click")
    return sorted(c.items(), key=lambda kv: (kv[0] is None, kv[0] or 0))


def quarantine(root):
    out = []
    for r in distinct_records(rows(root, "click_messages")):
        v = r["value"]
        if v is None or len(v) == 0:
            reason = "empty"
        else:
            try:
                bytes(v).decode("utf-8")
                reason = None
            except UnicodeDecodeError:
                reason = "bad_utf8"
            if reason is None and json_object(text_of(v)) is None:
                reason = "not_object"
        if reason:
            out.append((r["partition"], r["offset"], reason, text_of(v)))
    return sorted(out)


GAP = dt.timedelta(minutes=30)


def sessions(events):
    by_user = defaultdict(list)
    for e in events:
        if e["user_id"] is not None and e["timestamp"] is not None:
            by_user[e["user_id"]].append(e)
    out = []
    for uid, evs in by_user.items():
        evs.sort(key=lambda e: (e["timestamp"], e["partition"], e["offset"]))
        cur = []
        for e in evs:
            if cur and e["timestamp"] - cur[-1]["timestamp"] >= GAP:
                out.append((uid, cur))
                cur = []
            cur.append(e)
        out.append((uid, cur))
    return out


def session_rows(events):
    res = []
    for uid, s in sessions(events):
        res.append((uid, s[0]["timestamp"], s[-1]["timestamp"] + GAP, len(s),
                    sum(1 for e in s if e["action"] == "click"),
                    len({e["page_url"] for e in s if e["page_url"] is not None}),
                    s[0]["page_url"]))
    return sorted(res, key=lambda r: (r[0], r[1]))


def path_of(url):
    return url.split("?", 1)[0]


def transitions(events):
    c = Counter()
    for _, s in sessions(events):
        paged = [e for e in s if e["page_url"] is not None]
        for a, b in zip(paged, paged[1:]):
            c[(path_of(a["page_url"]), path_of(b["page_url"]))] += 1
    return sorted((a, b, n) for (a, b), n in c.items())


def commit_ranges(root):
    offsets = defaultdict(set)
    for name, topic in (("click_messages", "web_clicks"), ("profile_messages", "user_api_raw")):
        for r in rows(root, name):
            offsets[(topic, r["partition"])].add(r["offset"])
    groups = defaultdict(list)
    for c in rows(root, "consumer_commits"):
        groups[(c["group_id"], c["topic"], c["partition"])].append(c)
    out = []
    for (g, t, p), cs in groups.items():
        cs.sort(key=lambda c: (c["committed_at"], c["commit_id"]))
        prev = 0
        for c in cs:
            s, e = prev, c["next_offset"]
            n = sum(1 for o in offsets[(t, p)] if s <= o < e) if e > s else 0
            out.append((c["commit_id"], g, t, p, s, e, n, e < s))
            prev = e
    return sorted(out)


def lag_timeline(root):
    recs = defaultdict(list)
    for name, topic in (("click_messages", "web_clicks"), ("profile_messages", "user_api_raw")):
        for r in rows(root, name):
            recs[(topic, r["partition"])].append((naive(r["timestamp"]), r["offset"]))
    out = []
    for c in rows(root, "consumer_commits"):
        t = naive(c["committed_at"])
        best = max((o for ts, o in recs[(c["topic"], c["partition"])] if ts <= t), default=None)
        end = 0 if best is None else best + 1
        out.append((c["commit_id"], end, end - c["next_offset"]))
    return sorted(out)


PROFILE_FIELDS = ("gender", "email", "nationality", "phone", "first_name", "last_name",
                  "timezone_desc", "city", "country")


def _text_leaf(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def profile_users(root):
    out = []
    for r in distinct_records(rows(root, "profile_messages")):
        obj = json_object(text_of(r["value"]))
        res = obj.get("results") if obj else None
        if not isinstance(res, list):
            continue
        for pos, u in enumerate(res):
            u = u if isinstance(u, dict) else {}
            doc = {
                "gender": _text_leaf(u.get("gender")),
                "email": _text_leaf(u.get("email")),
                "nationality": _text_leaf(u.get("nat")),
                "phone": _text_leaf(u.get("phone")),
                "first_name": _text_leaf(_get(u, "name", "first")),
                "last_name": _text_leaf(_get(u, "name", "last")),
                "timezone_desc": _text_leaf(_get(u, "location", "timezone", "description")),
                "city": _text_leaf(_get(u, "location", "city")),
                "country": _text_leaf(_get(u, "location", "country")),
                "age": _text_leaf(_get(u, "dob", "age")),
            }
            doc.update(partition=r["partition"], offset=r["offset"], position=pos,
                       broker_time=naive(r["timestamp"]))
            out.append(doc)
    return out


def _order(u):
    return (u["broker_time"], u["partition"], u["offset"], u["position"])


def index_after_upsert(root):
    docs = {d["doc_id"]: tuple(d[f] for f in PROFILE_FIELDS)
            for d in rows(root, "profile_docs") if d["index_name"] == "user_profiles"}
    best = {}
    for u in profile_users(root):
        if not u["email"]:
            continue
        if u["email"] not in best or _order(u) > _order(best[u["email"]]):
            best[u["email"]] = u
    for email, u in best.items():
        docs[email] = tuple(u[f] for f in PROFILE_FIELDS)
    return sorted((k,) + v for k, v in docs.items())


def change_history(root):
    by_email = defaultdict(list)
    for u in profile_users(root):
        if u["email"]:
            by_email[u["email"]].append(u)
    out = []
    fields = [f for f in PROFILE_FIELDS if f != "email"]
    for email, us in by_email.items():
        us.sort(key=_order)
        versions = []
        for u in us:
            vals = tuple(u[f] for f in fields)
            if not versions or versions[-1][1] != vals:
                versions.append((u["broker_time"], vals))
        for i, (start, vals) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((email, i + 1, start, end) + vals)
    return sorted(out)


USER_PATHS = {
    "gender": ("gender",), "title": ("name", "title"), "first_name": ("name", "first"),
    "last_name": ("name", "last"), "street_number": ("location", "street", "number"),
    "street_name": ("location", "street", "name"), "city": ("location", "city"),
    "state": ("location", "state"), "country": ("location", "country"),
    "postcode": ("location", "postcode"), "tz_offset": ("location", "timezone", "offset"),
    "timezone_desc": ("location", "timezone", "description"), "email": ("email",),
    "phone": ("phone",), "nationality": ("nat",), "username": ("login", "username"),
    "dob_date": ("dob", "date"), "age": ("dob", "age"), "id_name": ("id", "name"),
    "id_value": ("id", "value"),
}


def flattened_users(root):
    out = []
    for r in distinct_records(rows(root, "profile_messages")):
        obj = json_object(text_of(r["value"]))
        res = obj.get("results") if obj else None
        if not isinstance(res, list):
            continue
        for pos, u in enumerate(res):
            vals = tuple(_text_leaf(_get(u, *path)) if isinstance(u, dict) else None
                         for path in USER_PATHS.values())
            out.append((r["partition"], r["offset"], pos, naive(r["timestamp"])) + vals)
    return sorted(out, key=lambda t: t[:3])


def validation(root):
    out = []
    for r in distinct_records(rows(root, "profile_messages")):
        v = r["value"]
        try:
            text = None if v is None else bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        obj = json_object(text)
        res = obj.get("results") if obj is not None else None
        if obj is None:
            status, users, no_email = "not_object", 0, 0
        elif not isinstance(res, list):
            status, users, no_email = "no_results", 0, 0
        else:
            users = len(res)
            no_email = sum(1 for u in res if not (isinstance(u, dict) and u.get("email")))
            info_n = _get(obj, "info", "results")
            if users == 0:
                status = "empty"
            elif (isinstance(info_n, (int, float)) and not isinstance(info_n, bool)
                  and info_n != users):
                status = "count_mismatch"
            else:
                status = "ok"
        out.append((r["partition"], r["offset"], status, users, no_email))
    return sorted(out)


def json_type_name(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def click_field_inventory(root):
    counts, types = Counter(), defaultdict(set)
    for r in distinct_records(rows(root, "click_messages")):
        obj = json_object(text_of(r["value"]))
        if obj is None:
            continue
        for k, v in obj.items():
            counts[k] += 1
            types[k].add(json_type_name(v))
    return sorted((k, n, sorted(types[k])) for k, n in counts.items())


def profile_field_inventory(root):
    counts, types = Counter(), defaultdict(set)

    def walk(obj, prefix):
        for k, v in obj.items():
            path = f"{prefix}.{k}" if prefix else k
            counts[path] += 1
            types[path].add(json_type_name(v))
            if isinstance(v, dict):
                walk(v, path)

    for r in distinct_records(rows(root, "profile_messages")):
        obj = json_object(text_of(r["value"]))
        res = obj.get("results") if obj else None
        if isinstance(res, list):
            for u in res:
                if isinstance(u, dict):
                    walk(u, "")
    return sorted((k, n, sorted(types[k])) for k, n in counts.items())
