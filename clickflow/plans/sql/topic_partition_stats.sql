-- Records, offset bounds, payload bytes and broker-time bounds per topic partition.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
           coalesce(octet_length(value), 0) AS bytes
    FROM click_messages
    UNION
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp"),
           coalesce(octet_length(value), 0)
    FROM profile_messages
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, CAST(sum(bytes) AS BIGINT) AS bytes,
       min(ts) AS first_time, max(ts) AS last_time
FROM recs
GROUP BY topic, "partition"
