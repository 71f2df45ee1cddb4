WITH waits AS (
    SELECT 'api' AS stage, event_ts AS entry, enqueued_at AS exit FROM event_logs WHERE enqueued_at IS NOT NULL
    UNION ALL
    SELECT 'broker', enqueued_at, created_at FROM event_logs WHERE enqueued_at IS NOT NULL
), moves AS (
    SELECT stage, entry AS moved_at, 1 AS change FROM waits
    UNION ALL
    SELECT stage, greatest(entry, exit), -1 FROM waits
)
SELECT stage, time_bucket(INTERVAL 10 SECOND, moved_at) AS bucket_start,
       count(*) FILTER (change = 1) AS entered,
       count(*) FILTER (change = -1) AS exited,
       (sum(sum(change)) OVER (PARTITION BY stage ORDER BY min(moved_at)))::BIGINT AS depth
FROM moves
GROUP BY 1, 2
