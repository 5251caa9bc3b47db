-- Messages and payload bytes per topic partition and broker-time minute.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
           coalesce(octet_length(value), 0) AS bytes
    FROM click_messages
    UNION
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp"),
           coalesce(octet_length(value), 0)
    FROM profile_messages
)
SELECT topic, "partition", date_trunc('minute', ts) AS minute, count(*) AS records,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(max(bytes) AS BIGINT) AS max_bytes
FROM recs
GROUP BY topic, "partition", date_trunc('minute', ts)
