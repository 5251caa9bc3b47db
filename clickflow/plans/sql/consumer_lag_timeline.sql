-- Lag at every commit: records already in the partition at commit time but not consumed.
WITH recs AS (
    SELECT topic, "partition", "offset", "timestamp" FROM click_messages
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp" FROM profile_messages
),
ends AS (
    SELECT c.commit_id,
           coalesce((SELECT max(r."offset") FROM recs r
                     WHERE r.topic = c.topic AND r."partition" = c."partition"
                       AND r."timestamp" <= c.committed_at) + 1, 0) AS end_offset
    FROM consumer_commits c
)
SELECT c.commit_id, c.group_id, c.topic, c."partition", timezone('UTC', c.committed_at) AS committed_at,
       c.next_offset, e.end_offset, e.end_offset - c.next_offset AS lag
FROM consumer_commits c JOIN ends e USING (commit_id)
