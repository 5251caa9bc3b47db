-- One unkeyed message per successful request, numbered in fetch order, round-robin partitions.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY fetch_id) AS rn
    FROM api_fetches
),
ok AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, fetch_id) AS pick
    FROM attempts
    WHERE rn = 1 AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
firsts AS (SELECT * FROM ok WHERE pick = 1),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, request_id) - 1 AS seq FROM firsts
)
SELECT request_id, seq, CAST(seq % 3 AS INTEGER) AS "partition", CAST(NULL AS BLOB) AS key,
       encode(body) AS value, timezone('UTC', fetched_at) AS "timestamp"
FROM numbered
