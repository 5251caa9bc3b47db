import datetime as dt
import json

from pyspark.sql import functions as F

from brute import click_events
from clickflow.functions.clicks import parse_clicks
from clickflow.operators.clicks import click_counts
from clickflow.plans import clicks
from clickflow.sources.topics import end_offsets, records_from


def test_republish_round_trips(spark, tables):
    msgs = clicks.click_events_republish(spark, tables)
    back = parse_clicks(msgs, ("user_id", "timestamp", "page_url", "action", "duration_ms"),
                        keep=())
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((e["user_id"], e["timestamp"], e["page_url"], e["action"], e["duration_ms"])
                  for e in click_events(tables)
                  if e["user_id"] is not None and e["timestamp"] is not None
                  and e["action"] is not None)
    assert got == want
    layout = sorted((r["partition"], r["offset"]) for r in msgs.collect())
    n = len(layout)
    assert layout == sorted((s % 3, s // 3) for s in range(n))


def test_read_from_start_offsets(spark, tables):
    env = spark.read.parquet(f"{tables}/click_messages.parquet")
    starts = spark.createDataFrame([(0, 5), (1, 10**9)], "partition int, offset bigint")
    got = records_from(env, starts).select("partition", "offset").collect()
    assert all(r["offset"] >= 5 for r in got if r["partition"] == 0)
    assert not any(r["partition"] == 1 for r in got)
    assert records_from(env, end_offsets(env)).count() == 0


def test_five_sample_clicks(spark):
    # Published sample events: five, three of them clicks by two users.
    rows = [
        (1001, "2025-12-14T09:25:01", "/home", "view", 1200),
        (1002, "2025-12-14T09:25:15", "/product/shirt-x", "view", 3500),
        (1001, "2025-12-14T09:25:20", "/product/shirt-x", "click", 0),
        (1003, "2025-12-14T09:25:25", "/search?q=shoes", "click", 0),
        (1001, "2025-12-14T09:25:35", "/add-to-cart", "click", 0),
    ]

    env = spark.createDataFrame(
        [(None, bytearray(json.dumps(dict(zip(
            ["user_id", "timestamp", "page_url", "action", "duration_ms"], r))).encode()),
          "clicks", i % 3, i // 3, dt.datetime(2025, 12, 14, 9, 26), 0)
         for i, r in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    counts = click_counts(parse_clicks(env, ("user_id", "action"), keep=()))
    assert sorted(tuple(r) for r in counts.collect()) == [(1001, 2), (1003, 1)]
    first_three = click_counts(parse_clicks(env.where("offset = 0"), ("user_id", "action"),
                                            keep=()))
    assert sorted(tuple(r) for r in first_three.collect()) == [(1001, 1)]


def test_publishing_again_adds_nothing(spark, data_dir, tmp_path):
    from clickflow.plans.clicks import click_events_republish
    from clickflow.plans.topics import api_fetch_publish

    root = f"{data_dir}/odd"
    for publish in (api_fetch_publish, click_events_republish):
        out = str(tmp_path / publish.__name__)
        sent = publish(spark, root, out).count()
        publish(spark, root, out)
        topic = spark.read.parquet(f"{out}/topic")
        assert topic.count() == sent == topic.select("partition", "offset").distinct().count()
    fields = {k for r in topic.select("value").collect() for k in [tuple(json.loads(r["value"]))]}
    assert fields == {("user_id", "timestamp", "page_url", "action", "duration_ms")}


def test_numbering_uses_several_tasks(spark):
    from clickflow.operators.ordered import numbered

    rows = spark.range(20_000).select((F.lit(19_999) - F.col("id")).alias("at"), F.lit(0).alias("hour"))
    got = numbered(rows, ["hour", "at"], "seq")
    assert got.where("seq != at").count() == 0 and got.count() == 20_000


def test_late_responses_are_published_once(spark, data_dir, tmp_path):
    """Rows that sort before published ones come behind them, and nothing is lost or renumbered."""
    import os

    from clickflow.plans.topics import api_fetch_publish

    for table, time, publish in (("api_fetches", "fetched_at", api_fetch_publish),
                                 ("click_messages", "timestamp", clicks.click_events_republish)):
        all_rows = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
        middle = all_rows.agg(F.percentile_approx(time, 0.5)).first()[0]
        out = str(tmp_path / table)
        for run, part in enumerate((all_rows.where(F.col(time) > middle), all_rows)):
            root = tmp_path / f"{table}-{run}"
            os.makedirs(root)
            part.write.parquet(str(root / f"{table}.parquet"))
            sent = publish(spark, str(root), out)
            topic = {(r.partition, r.offset): bytes(r.value)
                     for r in spark.read.parquet(f"{out}/topic").collect()}
            if run == 0:
                first = topic
        assert first and first.items() <= topic.items() and len(first) < len(topic)
        once = publish(spark, f"{data_dir}/odd", str(tmp_path / f"{table}-once"))
        assert sorted(topic.values()) == sorted(bytes(r.value) for r in once.collect())
        assert sent.count() == len(topic) == len({o * 3 + p for p, o in topic})
        assert max(o * 3 + p for p, o in topic) == len(topic) - 1
