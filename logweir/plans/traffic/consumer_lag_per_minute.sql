-- uses: keyed_logs
SELECT time_bucket(INTERVAL 1 MINUTE, created_at) AS minute_start,
       count(*) AS n_rows,
       count(*) / 60 AS rows_per_sec,
       count(lag_ms) AS lag_rows,
       (sum(lag_ms) // nullif(count(lag_ms), 0))::BIGINT AS avg_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM keyed_logs
GROUP BY 1
