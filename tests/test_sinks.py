import os

from clickflow.plans import clicks, topics
from clickflow.sinks.tables import publish_version, read_current, replace_table


def test_versioned_table_switches_readers(spark, tmp_path):
    root = str(tmp_path / "idx")
    first = publish_version(spark.createDataFrame([(1,)], "a int"), root)
    assert [r.a for r in read_current(spark, root).collect()] == [1]
    second = publish_version(spark.createDataFrame([(2,), (3,)], "a int"), root)
    assert sorted(r.a for r in read_current(spark, root).collect()) == [2, 3]
    assert first != second and os.path.isdir(first)


def test_backfill_replaces_earlier_run(spark, tables, tmp_path):
    out = str(tmp_path / "backfill")
    # A made-up earlier backfill that the new run must replace.
    replace_table(spark.createDataFrame([(-5, 1)], "user_id int, total_clicks bigint"), out)
    def key(r):
        return (r[0] is None, r[0] or 0, r[1])
    got = sorted((tuple(r) for r in clicks.click_counts_replay(spark, tables, out).collect()),
                 key=key)
    assert sorted((tuple(r) for r in read_current(spark, out).collect()), key=key) == got
    assert (-5, 1) not in got


def test_parse_writes_typed_rows_and_quarantine(spark, tables, tmp_path):
    out = str(tmp_path / "parse")
    typed = clicks.click_events_parse(spark, tables, out)
    quarantine = read_current(spark, f"{out}/quarantine")
    assert typed.count() == read_current(spark, f"{out}/events").count()
    assert typed.columns == ["partition", "offset", "broker_time", "user_id", "timestamp",
                             "page_url", "action", "duration_ms"]
    expected = clicks.click_quarantine(spark, tables, str(tmp_path / "q"))
    key = ["partition", "offset", "reason"]
    assert sorted(tuple(r) for r in quarantine.select(*key).collect()) == \
        sorted(tuple(r) for r in expected.select(*key).collect())


def test_publish_stores_responses_first(spark, tables, tmp_path):
    out = str(tmp_path / "pub")
    messages = topics.api_fetch_publish(spark, tables, out)
    stored = spark.read.parquet(f"{out}/responses")
    topic = spark.read.parquet(f"{out}/topic")
    assert messages.count() == stored.count() == topic.count()
    assert topic.select("topic").distinct().collect()[0][0] == "user_api_raw"
    fetches = spark.read.parquet(f"{tables}/api_fetches.parquet")
    quarantined = read_current(spark, f"{out}/quarantine").count()
    attempts = fetches.select("request_id", "attempt").distinct().count()
    assert quarantined <= attempts
