-- uses: run_rows
SELECT run_id,
       count(*) AS sample_size,
       (sum(latency_ms) // count(*))::BIGINT AS avg_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM run_rows
GROUP BY run_id
