-- Click records inside the half-open ranges the dashboard-replay group committed.
WITH ranges AS (
    SELECT "partition", min(next_offset) AS start_offset, max(next_offset) AS end_offset
    FROM consumer_commits
    WHERE group_id = 'dashboard-replay' AND topic = 'web_clicks'
    GROUP BY "partition"
)
SELECT DISTINCT m."partition", m."offset", m.key, m.value, timezone('UTC', m."timestamp") AS "timestamp"
FROM click_messages m
JOIN ranges r ON r."partition" = m."partition"
WHERE m."offset" >= r.start_offset AND m."offset" < r.end_offset
