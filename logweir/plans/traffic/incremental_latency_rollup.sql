-- uses: keyed_logs
SELECT source_key, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start,
       count(*) AS n_rows,
       sum(latency_ms)::BIGINT AS sum_ms,
       min(latency_ms) AS min_ms,
       max(latency_ms) AS max_ms,
       sum_ms // n_rows AS avg_ms,
       timezone('UTC', max(created_at))::DATE AS last_load_date
FROM keyed_logs
GROUP BY 1, 2
