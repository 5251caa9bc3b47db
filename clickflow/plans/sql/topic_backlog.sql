-- Unread range of every consumer group per partition of the topics it commits to.
WITH ends AS (
    SELECT topic, "partition", max("offset") + 1 AS end_offset FROM click_messages GROUP BY 1, 2
    UNION ALL
    SELECT topic, "partition", max("offset") + 1 FROM profile_messages GROUP BY 1, 2
),
ranked AS (
    SELECT group_id, topic, "partition", next_offset,
           row_number() OVER (PARTITION BY group_id, topic, "partition"
                              ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM consumer_commits
),
group_topics AS (SELECT DISTINCT group_id, topic FROM consumer_commits)
SELECT g.group_id, g.topic, e."partition", coalesce(r.next_offset, 0) AS committed,
       e.end_offset, e.end_offset - coalesce(r.next_offset, 0) AS backlog
FROM group_topics g
JOIN ends e ON e.topic = g.topic
LEFT JOIN ranked r ON r.rn = 1 AND r.group_id = g.group_id AND r.topic = g.topic
                  AND r."partition" = e."partition"
