-- uses: keyed_logs
WITH breaches AS (
    SELECT source_key, time_bucket(INTERVAL 1 MINUTE, created_at) AS minute_start,
           count(*) AS minute_rows, max(latency_ms) AS worst
    FROM keyed_logs
    GROUP BY 1, 2
    HAVING sum(latency_ms) > 2000 * count(*)
), grouped AS (
    SELECT *, minute_start - to_minutes(row_number() OVER (PARTITION BY source_key ORDER BY minute_start)) AS episode
    FROM breaches
)
SELECT source_key,
       min(minute_start) AS episode_start,
       max(minute_start) + INTERVAL 1 MINUTE AS episode_end,
       count(*) AS n_minutes,
       sum(minute_rows)::BIGINT AS n_rows,
       max(worst) AS max_ms
FROM grouped
GROUP BY source_key, episode
