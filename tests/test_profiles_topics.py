from brute import change_history, commit_ranges, index_after_upsert, lag_timeline, rows
from clickflow.plans import profiles, topics


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_commit_ranges_count_distinct_offsets(spark, tables):
    got = sorted(_rows(topics.commit_batch_ranges(spark, tables)))
    assert got == commit_ranges(tables)


def test_lag_is_as_of_commit_time(spark, tables):
    got = sorted(_rows(topics.consumer_lag_timeline(spark, tables),
                       ["commit_id", "end_offset", "lag"]))
    assert got == lag_timeline(tables)


def test_upsert_latest_message_wins(spark, tables):
    got = sorted(_rows(profiles.profile_snapshot_batch(spark, tables)))
    assert got == index_after_upsert(tables)
    count = profiles.index_document_count(spark, tables).collect()[0]["documents"]
    assert count == len(got)


def test_change_history_versions(spark, tables):
    got = sorted(_rows(profiles.profile_change_history(spark, tables)))
    assert got == change_history(tables)


def test_rewinds_are_backward_moves(spark, tables):
    got = _rows(topics.commit_rewinds(spark, tables), ["commit_id", "rewound"])
    assert all(n > 0 for _, n in got)
    ranges = {r[0]: r for r in commit_ranges(tables)}
    assert sorted(c for c, _ in got) == sorted(c for c, r in ranges.items() if r[7])


def test_backlog_uses_latest_commit(spark, tables):
    got = _rows(topics.topic_backlog(spark, tables))
    for g, t, p, committed, end, backlog in got:
        assert backlog == end - committed
    commits = rows(tables, "consumer_commits")
    for g, t, p, committed, end, backlog in got:
        mine = [c for c in commits if (c["group_id"], c["topic"], c["partition"]) == (g, t, p)]
        if mine:
            last = max(mine, key=lambda c: (c["committed_at"], c["commit_id"]))
            assert committed == last["next_offset"]
        else:
            assert committed == 0


def test_publish_numbers_densely(spark, tables):
    got = sorted(_rows(topics.api_fetch_publish(spark, tables), ["seq", "partition"]))
    assert [s for s, _ in got] == list(range(len(got)))
    assert all(p == s % 3 for s, p in got)
