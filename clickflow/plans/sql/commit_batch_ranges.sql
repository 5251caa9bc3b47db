-- Offset range [previous commit, this commit) of every commit and the distinct offsets in it.
WITH c AS (
    SELECT *, coalesce(lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                              ORDER BY committed_at, commit_id), 0) AS start_offset
    FROM consumer_commits
),
recs AS (
    SELECT DISTINCT topic, "partition", "offset" FROM click_messages
    UNION
    SELECT DISTINCT topic, "partition", "offset" FROM profile_messages
)
SELECT c.commit_id, c.group_id, c.topic, c."partition", c.start_offset,
       c.next_offset AS end_offset,
       (SELECT count(*) FROM recs r
        WHERE r.topic = c.topic AND r."partition" = c."partition"
          AND r."offset" >= c.start_offset AND r."offset" < c.next_offset) AS records,
       c.next_offset < c.start_offset AS rewind
FROM c
