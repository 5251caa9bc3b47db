"""Jobs agree with their independent SQL statement of the same result."""

import datetime as dt
import os

import duckdb
import pytest

from clickflow.plans import profiles, topics
from clickflow.plans.reference_sql import reference_sql

JOBS = {
    "topic_partition_stats": topics.topic_partition_stats,
    "topic_throughput_per_minute": topics.topic_throughput_per_minute,
    "topic_backlog": topics.topic_backlog,
    "commit_rewinds": topics.commit_rewinds,
    "commit_batch_ranges": topics.commit_batch_ranges,
    "consumer_lag_timeline": topics.consumer_lag_timeline,
    "api_fetch_status_hourly": topics.api_fetch_status_hourly,
    "api_request_outcomes": topics.api_request_outcomes,
    "api_fetch_publish": topics.api_fetch_publish,
    "index_pattern_scan": profiles.index_pattern_scan,
    "index_latest_documents": profiles.index_latest_documents,
    "topic_read_offset_range": topics.topic_read_offset_range,
}
TABLES = ("click_messages", "profile_messages", "profile_docs", "site_users",
          "consumer_commits", "api_fetches")


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(reference_sql()[name]).fetchall()),
                  key=_key)
    df = JOBS[name](spark, tables)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
