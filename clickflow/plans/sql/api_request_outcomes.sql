-- Per API request: attempts, final status, success and time span.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY fetch_id) AS rn
    FROM api_fetches
),
kept AS (SELECT * FROM attempts WHERE rn = 1)
SELECT request_id,
       arg_min(url, attempt) AS url,
       CAST(count(*) AS INTEGER) AS attempts,
       (SELECT k2.status FROM kept k2 WHERE k2.request_id = k.request_id
        ORDER BY k2.attempt DESC LIMIT 1) AS final_status,
       bool_or(coalesce(status = 200, false)) AS succeeded,
       min(timezone('UTC', fetched_at)) AS first_fetched_at,
       max(timezone('UTC', fetched_at)) AS last_fetched_at
FROM kept k
GROUP BY request_id
