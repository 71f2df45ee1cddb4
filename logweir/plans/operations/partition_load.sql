-- uses: distinct_messages
WITH seconds AS (
    SELECT partition_id, count(*) AS n, sum(body_bytes)::BIGINT AS size,
           greatest(100 * n / 1000, 100 * size / 1048576) AS utilisation
    FROM distinct_messages
    GROUP BY partition_id, date_trunc('second', enqueued_at)
)
SELECT partition_id,
       sum(n)::BIGINT AS messages,
       sum(size) / sum(n) AS avg_bytes,
       sum(n) / avg(sum(n)) OVER () AS skew,
       max(n) AS peak_messages,
       max(size) AS peak_bytes,
       max(utilisation) AS peak_utilisation_pct,
       count(*) FILTER (utilisation > 80) AS hot_seconds,
       hot_seconds > 0 AS flagged
FROM seconds
GROUP BY partition_id
