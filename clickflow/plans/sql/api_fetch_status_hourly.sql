-- User-API attempts per hour by outcome, with mean response time.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY fetch_id) AS rn
    FROM api_fetches
)
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status = 503) AS unavailable,
       count(*) FILTER (WHERE status NOT IN (200, 429, 503)) AS other_status,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       avg(elapsed_ms) AS avg_elapsed_ms
FROM attempts
WHERE rn = 1
GROUP BY 1
