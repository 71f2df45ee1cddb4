WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, enqueued_at) AS second_start, count(*) AS enqueued
    FROM event_logs
    WHERE enqueued_at IS NOT NULL
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 MINUTE, second_start) AS minute_start,
       sum(enqueued)::BIGINT AS n_rows,
       sum(enqueued) / 60 AS events_per_sec,
       max(enqueued) AS peak_second
FROM seconds
GROUP BY 1
