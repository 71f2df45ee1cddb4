-- uses: distinct_messages
WITH counts AS (
    SELECT partition_id, broker_key, count(*) AS messages,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY partition_id) AS share_pct
    FROM distinct_messages
    GROUP BY partition_id, broker_key
)
SELECT partition_id,
       (row_number() OVER (PARTITION BY partition_id ORDER BY messages DESC, broker_key))::INT AS place,
       broker_key, messages, share_pct
FROM counts
WHERE broker_key IS NOT NULL
QUALIFY place <= 5
