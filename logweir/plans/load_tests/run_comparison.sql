-- uses: client_runs, run_landings
WITH figures AS (
    SELECT run_id, test_type, started_at, store_tier,
           requests_per_sec AS request_rate,
           latencies[len(latencies) * 9 // 10 + 1] AS p90_ms,
           n_rows / nullif(span_seconds, 0) AS insert_rate
    FROM client_runs LEFT JOIN run_landings USING (run_id)
    WHERE requests > 0
)
SELECT run_id, lag(run_id) OVER history AS previous_run_id, store_tier, request_rate, p90_ms, insert_rate,
       100 * request_rate / nullif(lag(request_rate) OVER history, 0) - 100 AS request_rate_change_pct,
       100 * p90_ms / nullif(lag(p90_ms) OVER history, 0) - 100 AS p90_change_pct,
       100 * insert_rate / nullif(lag(insert_rate) OVER history, 0) - 100 AS insert_rate_change_pct
FROM figures
WINDOW history AS (PARTITION BY test_type ORDER BY started_at, run_id)
