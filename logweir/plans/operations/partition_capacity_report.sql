-- uses: distinct_messages
WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, enqueued_at) AS second_start, count(*) AS n, sum(body_bytes)::BIGINT AS size
    FROM distinct_messages
    GROUP BY ALL
), hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, second_start) AS hour_start,
           sum(n)::BIGINT AS messages, max(n) AS peak_messages, max(size) AS peak_bytes,
           greatest(peak_messages / 1000, peak_bytes / 1048576) AS peak_load
    FROM seconds
    GROUP BY 1
)
SELECT *,
       if(peak_bytes / 1048576 > peak_messages / 1000, 'bytes', 'messages') AS bound_by,
       ceil(greatest(6 * peak_messages / 5000, 6 * peak_bytes / (5 * 1048576)))::BIGINT AS partitions_needed,
       least(ceil(max(peak_load) OVER (ORDER BY hour_start)), 40)::BIGINT AS throughput_units
FROM hours
