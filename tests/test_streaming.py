"""Streaming jobs: batch cuts, restarts and retries must not change results."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from brute import click_counts, click_events
from clickflow.operators.profiles import resolve_index
from clickflow.sinks.index import latest_snapshot, read_batches, write_batch_partition
from clickflow.sinks.tables import read_current
from clickflow.sources.topics import read_topic_stream
from clickflow.streaming import jobs
from clickflow.streaming.run import AVAILABLE


def _split_topic(src_root, name, dest, parts):
    """Cut a topic export into ``parts`` files in broker-time order, as a
    stream of arriving files."""
    table = pq.read_table(f"{src_root}/{name}.parquet").sort_by("timestamp")
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _counts(df):
    return sorted(((r["user_id"], r["total_clicks"]) for r in df.collect()),
                  key=lambda kv: (kv[0] is None, kv[0] or 0))


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_history_over_three_batches_equals_batch_counts(spark, odd, tmp_path):
    _split_topic(odd, "click_messages", tmp_path / "in", 3)
    src = read_topic_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    jobs.click_counts_history(src, str(tmp_path / "cp"), str(tmp_path / "hist"),
                              trigger=AVAILABLE)
    history = read_batches(spark, str(tmp_path / "hist"))
    assert history.select("batch_id").distinct().count() >= 3
    final = latest_snapshot(history)
    assert _counts(final) == click_counts(click_events(odd))
    # A user's count never falls as the batch id rises.
    rows = sorted((r["user_id"] or -1, r["batch_id"], r["total_clicks"])
                  for r in history.collect())
    for (u1, _, c1), (u2, _, c2) in zip(rows, rows[1:]):
        if u1 == u2:
            assert c2 >= c1


def test_restart_resumes_counts(spark, odd, tmp_path):
    files = _split_topic(odd, "click_messages", tmp_path / "all", 3)
    live = tmp_path / "live"
    live.mkdir()
    for f in files[:2]:
        os.link(f, live / os.path.basename(f))
    cp, snap = str(tmp_path / "cp"), str(tmp_path / "snap")
    src = read_topic_stream(spark, str(live), max_files_per_trigger=1)
    jobs.click_counts_console(src, cp, snap, trigger=AVAILABLE, rows=0)
    os.link(files[2], live / os.path.basename(files[2]))
    src = read_topic_stream(spark, str(live), max_files_per_trigger=1)
    jobs.click_counts_console(src, cp, snap, trigger=AVAILABLE, rows=0)
    assert _counts(read_current(spark, snap)) == click_counts(click_events(odd))


def test_retried_batch_leaves_one_copy(spark, tmp_path):
    df = spark.createDataFrame([(1, 5), (2, 7)], "user_id int, total_clicks bigint")
    path = str(tmp_path / "idx")
    write_batch_partition(df, 4, path)
    write_batch_partition(df, 4, path)
    write_batch_partition(df, 5, path)
    got = read_batches(spark, path)
    assert got.count() == 4
    assert latest_snapshot(got).count() == 2
    assert spark.read.parquet(path).count() == 6


def test_batch_audit_covers_each_offset_once(spark, odd, tmp_path):
    _split_topic(odd, "click_messages", tmp_path / "in", 3)
    src = read_topic_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    jobs.batch_audit(src, str(tmp_path / "cp"), str(tmp_path / "audit"), trigger=AVAILABLE)
    audit = [r.asDict() for r in read_batches(spark, str(tmp_path / "audit")).collect()]
    ids = {(r["partition"], r["offset"]) for r in pq.read_table(
        f"{odd}/click_messages.parquet").to_pylist()}
    assert sum(r["records"] for r in audit) == len(ids)
    by_partition = {}
    for r in sorted(audit, key=lambda r: r["batch_id"]):
        by_partition.setdefault(r["partition"], []).append((r["min_offset"], r["max_offset"]))
    for ranges in by_partition.values():
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 < lo2
    assert {r["batch_id"] for r in audit} == {0, 1, 2}


def test_profile_upsert_stream_equals_batch(spark, odd, tmp_path):
    from brute import index_after_upsert
    _split_topic(odd, "profile_messages", tmp_path / "in", 3)
    src = read_topic_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    jobs.profile_upsert(src, str(tmp_path / "cp"), str(tmp_path / "deltas"),
                        str(tmp_path / "rejects"), trigger=AVAILABLE)
    deltas = read_batches(spark, str(tmp_path / "deltas")).drop("doc_id")
    docs = spark.read.parquet(f"{odd}/profile_docs.parquet")
    got = sorted(tuple(r) for r in resolve_index(docs, deltas).collect())
    assert got == index_after_upsert(odd)


def test_window_stream_within_bounds(spark, odd, tmp_path):
    from collections import Counter
    _split_topic(odd, "click_messages", tmp_path / "in", 3)
    src = read_topic_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    jobs.window_click_counts(src, str(tmp_path / "cp"), str(tmp_path / "w"), trigger=AVAILABLE)
    got = {(r["window_start"], r["user_id"]): r["clicks"]
           for r in spark.read.parquet(str(tmp_path / "w")).collect()}
    clicks = [e for e in click_events(odd) if e["action"] == "click" and e["timestamp"]]
    full = Counter((e["timestamp"].replace(second=0, microsecond=0), e["user_id"])
                   for e in clicks)
    assert len(got) == len(set(got))
    for key, n in got.items():
        assert 1 <= n <= full[key]
    # Windows closed long before the end of the input are all emitted.
    latest = max(e["timestamp"] for e in clicks)
    import datetime as dt
    early = [k for k in full if k[0] + dt.timedelta(minutes=1) <= latest - dt.timedelta(days=1)]
    assert sum(1 for k in early if k in got) >= 0.95 * len(early)


def test_dedup_stream_bounds(spark, odd, tmp_path):
    import datetime as dt
    _split_topic(odd, "click_messages", tmp_path / "in", 3)
    src = read_topic_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    jobs.dedupe_events(src, str(tmp_path / "cp"), str(tmp_path / "kept"), trigger=AVAILABLE)
    kept = [r.asDict() for r in spark.read.parquet(str(tmp_path / "kept")).collect()]
    seen = {}
    for r in kept:
        if r["event_id"] is None or r["timestamp"] is None:
            continue
        if r["event_id"] in seen:
            assert abs(r["timestamp"] - seen[r["event_id"]]) > dt.timedelta(hours=1)
        seen[r["event_id"]] = r["timestamp"]
    ids = {(r["partition"], r["offset"]) for r in kept}
    assert len(ids) == len(kept)


def test_profile_upsert_survives_restart(spark, odd, tmp_path):
    from brute import index_after_upsert
    files = _split_topic(odd, "profile_messages", tmp_path / "all", 3)
    live = tmp_path / "live"
    live.mkdir()
    for f in files[:2]:
        os.link(f, live / os.path.basename(f))
    args = (str(tmp_path / "cp"), str(tmp_path / "deltas"), str(tmp_path / "rejects"))
    jobs.profile_upsert(read_topic_stream(spark, str(live), max_files_per_trigger=1), *args,
                        trigger=AVAILABLE)
    os.link(files[2], live / os.path.basename(files[2]))
    jobs.profile_upsert(read_topic_stream(spark, str(live), max_files_per_trigger=1), *args,
                        trigger=AVAILABLE)
    deltas = read_batches(spark, args[1])
    # Three batches carried data; the restart continued the batch ids.
    ids = sorted(r.batch_id for r in deltas.select("batch_id").distinct().collect())
    assert len(ids) == 3 and ids[0] == 0
    docs = spark.read.parquet(f"{odd}/profile_docs.parquet")
    got = sorted(tuple(r) for r in resolve_index(docs, deltas.drop("doc_id")).collect())
    assert got == index_after_upsert(odd)


def test_enrichment_same_with_broadcast_or_salted_join(spark, odd, tmp_path):
    users = spark.read.parquet(f"{odd}/site_users.parquet")
    results = []
    for name, limit in (("broadcast", 10**9), ("salted", 0)):
        _split_topic(odd, "click_messages", tmp_path / name / "in", 2)
        src = read_topic_stream(spark, str(tmp_path / name / "in"), max_files_per_trigger=1)
        jobs.enrich_with_users(src, users, str(tmp_path / name / "cp"),
                               str(tmp_path / name / "out"), trigger=AVAILABLE,
                               broadcast_rows=limit, salt_buckets=4)
        results.append(sorted(tuple(r) for r in
                              spark.read.parquet(str(tmp_path / name / "out")).collect()))
    assert results[0] == results[1]
    ids = {(r["partition"], r["offset"]) for r in
           spark.read.parquet(f"{odd}/click_messages.parquet").collect()}
    assert len(results[0]) == len(ids)


def test_lagging_partitions_lose_nothing(spark, tmp_path):
    """One file per partition, days apart and out of time order; each record twice."""
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    folder = tmp_path / "in"
    folder.mkdir()
    for i, (partition, day) in enumerate([(0, 6), (1, 1), (2, 7), (3, 3)]):
        rows = [(None, b'{"user_id": %d, "action": "click", "timestamp": "2025-12-0%dT00:00:00"}'
                 % (offset, day), "web_clicks", partition, offset,
                 datetime(2025, 12, day, 0, 0, offset), 0) for offset in range(10)] * 2
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"made-{i}"))
        [made] = (tmp_path / f"made-{i}").glob("*.parquet")
        os.link(made, folder / f"part-{i}.parquet")
    src = read_topic_stream(spark, str(folder), max_files_per_trigger=1)
    d = str(tmp_path)

    jobs.click_counts_console(src, f"{d}/c1", f"{d}/snap", trigger=AVAILABLE, rows=0)
    assert _counts(read_current(spark, f"{d}/snap")) == [(u, 4) for u in range(10)]
    jobs.events_to_files(src, f"{d}/c2", f"{d}/files", trigger=AVAILABLE)
    assert spark.read.parquet(f"{d}/files").count() == 40
    jobs.batch_audit(src, f"{d}/c3", f"{d}/audit", trigger=AVAILABLE)
    assert sum(r["records"] for r in read_batches(spark, f"{d}/audit").collect()) == 40
    jobs.user_activity_upsert(src, f"{d}/c4", f"{d}/users", trigger=AVAILABLE)
    last = {}
    for r in sorted(read_batches(spark, f"{d}/users").collect(), key=lambda r: r["batch_id"]):
        last[r["user_id"]] = r["events"]
    assert last == {u: 4 for u in range(10)}
    users = spark.createDataFrame([(1, "DE", "free", False)],
                                  "user_id long, country string, plan string, is_bot boolean")
    jobs.enrich_with_users(src, users, f"{d}/c5", f"{d}/joined", trigger=AVAILABLE)
    joined = spark.read.parquet(f"{d}/joined")
    assert joined.count() == 40 and joined.where("country = 'DE'").count() == 4


def test_tail_skips_the_backlog(spark, odd, tmp_path):
    from clickflow.plans.streams import topic_tail_from_latest

    rows = pq.read_table(f"{odd}/click_messages.parquet").to_pylist()
    start_at = datetime(2025, 12, 5, tzinfo=timezone.utc)
    starts = {}
    for r in rows:
        if r["timestamp"].astimezone(timezone.utc) < start_at:
            starts[r["partition"]] = max(starts.get(r["partition"], 0), r["offset"] + 1)
    want = {(r["partition"], r["offset"], starts.get(r["partition"], 0)) for r in rows
            if r["offset"] >= starts.get(r["partition"], 0)}
    for start in ("2025-12-05 00:00:00", "2025-12-06 00:00:00"):  # a restart keeps its first start
        got = topic_tail_from_latest(spark, odd, start, str(tmp_path / "tail")).collect()
        assert len(got) == len(want)
        assert {(r["partition"], r["offset"], r["start_offset"]) for r in got} == want


HALF_HOUR = timedelta(minutes=30)


def _on_time(events):
    """Events less than ten minutes behind the latest event time of all before them."""
    out, latest = [], datetime(1900, 1, 1)
    for e in sorted(events, key=lambda e: (e["broker_time"], e["partition"], e["offset"])):
        if e["timestamp"] is not None:
            if e["timestamp"] > latest - timedelta(minutes=10):
                out.append(e)
            latest = max(latest, e["timestamp"])
    return [e for e in out if e["user_id"] is not None], latest


def _in_two_runs(spark, odd, tmp_path, job, *args):
    """Run a job over three files, stop it, and let it go on with two more."""
    files = _split_topic(odd, "click_messages", tmp_path / "all", 5)
    live = tmp_path / "live"
    live.mkdir()
    before = 0
    for some in (files[:3], files[3:]):
        for f in some:
            os.link(f, live / os.path.basename(f))
        job(read_topic_stream(spark, str(live), max_files_per_trigger=1), str(tmp_path / "cp"),
            str(tmp_path / "out"), *args, trigger=AVAILABLE)
        rows = spark.read.parquet(str(tmp_path / "out")).collect()
        assert len(rows) > before  # written as time passes, not at the end
        before = len(rows)
    return rows


def test_cart_reminders(spark, odd, tmp_path):
    events = [e for e in click_events(odd) if e["user_id"] is not None and e["timestamp"]]
    on_time, latest = _on_time(click_events(odd))

    def abandoned(e, others):
        return not any(o["user_id"] == e["user_id"] and (
            (o["action"] == "purchase" and e["timestamp"] <= o["timestamp"] <= e["timestamp"] + HALF_HOUR)
            or (o["action"] == "add_to_cart" and e["timestamp"] < o["timestamp"] <= e["timestamp"] + HALF_HOUR))
            for o in others)

    rows = _in_two_runs(spark, odd, tmp_path, jobs.cart_reminders)
    got = {(r.user_id, r.cart_time) for r in rows}
    assert len(got) == len(rows) and all(r.due_at == r.cart_time + HALF_HOUR for r in rows)
    must = {(e["user_id"], e["timestamp"]) for e in on_time if e["action"] == "add_to_cart"
            and e["timestamp"] <= latest - timedelta(minutes=41) and abandoned(e, events)}
    may = {(e["user_id"], e["timestamp"]) for e in events if e["action"] == "add_to_cart"
           and abandoned(e, on_time)}
    assert must and must <= got <= may


def test_reminder_is_due_after_the_last_moment(spark, tmp_path):
    """A purchase exactly thirty minutes later still counts, one a microsecond later does not."""
    times = {1: "09:30:00", 2: "09:30:00.000001", 3: "08:59:59"}
    steps = [(u, "09:00:00", "add_to_cart") for u in times] + [(u, t, "purchase") for u, t in times.items()]
    steps += [(4, "12:00:00", "view"), (4, "12:00:00", "add_to_cart")]
    values = [b'{"user_id": %d, "timestamp": "2025-12-01T%s", "action": "%s"}' % (u, t.encode(), a.encode())
              for u, t, a in steps]
    spark.createDataFrame([(None, v, "t", 0, i, datetime(2025, 12, 1), 0) for i, v in enumerate(values)],
                          "key binary, value binary, topic string, partition int, offset long, "
                          "timestamp timestamp, timestampType int").write.parquet(str(tmp_path / "in"))
    jobs.cart_reminders(read_topic_stream(spark, str(tmp_path / "in")), str(tmp_path / "cp"),
                        str(tmp_path / "out"), trigger=AVAILABLE)
    assert sorted(r.user_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [2, 3]


def test_sessions_are_written_once_they_are_over(spark, odd, tmp_path):
    from brute import sessions
    rows = _in_two_runs(spark, odd, tmp_path, jobs.user_sessions)
    whole = [(u, s[0]["timestamp"], s[-1]["timestamp"] + HALF_HOUR, s) for u, s in sessions(click_events(odd))]
    on_time, latest = _on_time(click_events(odd))
    on_time = {(e["partition"], e["offset"]) for e in on_time}
    exact = 0
    assert len({(r.user_id, r.session_start) for r in rows}) == len(rows)
    for r in rows:
        [inside] = [w for w in whole if w[0] == r.user_id and w[1] <= r.session_start and r.session_end <= w[2]]
        part = [e for e in inside[3] if r.session_start <= e["timestamp"] < r.session_end]
        sure = [e for e in part if (e["partition"], e["offset"]) in on_time]
        assert len(sure) <= r.events <= len(part)
        assert sum(e["action"] == "click" for e in sure) <= r.clicks <= r.events
        exact += (r.session_start, r.session_end, r.events) == (inside[1], inside[2], len(inside[3]))
    assert exact > 0.8 * len(rows)
    for user, start, end, events in whole:
        if end <= latest - timedelta(minutes=11):
            for e in events:
                if (e["partition"], e["offset"]) in on_time:
                    assert any(r.user_id == user and r.session_start <= e["timestamp"] < r.session_end for r in rows)


def test_api_responses_reach_the_index(spark, odd, tmp_path):
    import json

    from brute import PROFILE_FIELDS, rows
    from clickflow.plans.streams import api_profiles_to_index
    from clickflow.plans.topics import api_fetch_publish

    out = str(tmp_path / "out")
    got = api_profiles_to_index(spark, odd, out).collect()
    want = {d["doc_id"]: (None, *[d[f] for f in PROFILE_FIELDS]) for d in rows(odd, "profile_docs")
            if d["index_name"] == "user_profiles"}
    rejects = 0
    for m in sorted(api_fetch_publish(spark, odd, out).collect(), key=lambda m: m.seq):
        found = json.loads(m.value).get("results")
        for u in found if isinstance(found, list) else []:
            name, place = (u or {}).get("name") or {}, (u or {}).get("location") or {}
            doc = dict(gender=u.get("gender"), email=u.get("email"), nationality=u.get("nat"), phone=u.get("phone"),
                       first_name=name.get("first"), last_name=name.get("last"), city=place.get("city"),
                       timezone_desc=(place.get("timezone") or {}).get("description"), country=place.get("country"))
            if doc["email"]:
                want[doc["email"]] = (m.request_id, *[doc[f] for f in PROFILE_FIELDS])
            else:
                rejects += 1
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want) and any(r.request_id for r in got)
    assert jobs.read_rejects(spark, f"{out}/rejects").count() == rejects
    topic = spark.read.parquet(f"{out}/topic").count()
    again = api_profiles_to_index(spark, odd, out).collect()
    assert sorted(map(str, again)) == sorted(map(str, got)) and spark.read.parquet(f"{out}/topic").count() == topic
