-- uses: run_rows
SELECT run_id,
       count(row_id) AS n_rows,
       min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts,
       date_diff('second', timezone('UTC', first_event_ts), timezone('UTC', last_event_ts)) AS span_seconds,
       n_rows / nullif(span_seconds, 0) AS events_per_sec,
       count(DISTINCT id_key) AS distinct_ids,
       n_rows - distinct_ids AS duplicate_rows,
       (sum(latency_ms) // nullif(n_rows, 0))::BIGINT AS avg_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM load_runs
LEFT JOIN (SELECT * FROM run_rows WHERE event_ts > reported_at - INTERVAL 1 HOUR) USING (run_id)
GROUP BY run_id
