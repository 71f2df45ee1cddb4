-- The latency figures of each source.
-- uses: keyed_logs
SELECT source_key,
       count(*) AS n_rows,
       (sum(latency_ms) // count(*))::BIGINT AS avg_ms,
       min(latency_ms) AS min_ms,
       max(latency_ms) AS max_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       (sum(publish_ms) // nullif(count(publish_ms), 0))::BIGINT AS avg_publish_ms,
       (sum(lag_ms) // nullif(count(lag_ms), 0))::BIGINT AS avg_consume_ms,
       min(event_ts) AS first_event_ts,
       max(created_at) AS last_created_at,
       date_diff('second', timezone('UTC', first_event_ts), timezone('UTC', last_created_at)) AS wall_seconds,
       (round(10 * n_rows / nullif(wall_seconds, 0)) / 10)::DECIMAL(10, 1) AS events_per_sec
FROM keyed_logs
GROUP BY source_key
