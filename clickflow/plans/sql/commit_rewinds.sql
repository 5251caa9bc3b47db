-- Commits that moved a group's committed offset backwards.
WITH ordered AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at, commit_id) AS previous_offset
    FROM consumer_commits
)
SELECT commit_id, group_id, topic, "partition", timezone('UTC', committed_at) AS committed_at,
       previous_offset, next_offset, previous_offset - next_offset AS rewound
FROM ordered
WHERE next_offset < previous_offset
