-- uses: client_runs
SELECT run_id, requests, events_sent, errors, requests_per_sec, events_per_sec,
       coalesce(latencies[len(latencies) * 50 // 100 + 1], 0) AS p50_ms,
       coalesce(latencies[len(latencies) * 95 // 100 + 1], 0) AS p95_ms,
       coalesce(latencies[len(latencies) * 99 // 100 + 1], 0) AS p99_ms,
       coalesce(list_min(latencies), 0) AS min_ms,
       coalesce(list_max(latencies), 0) AS max_ms,
       coalesce(list_avg(latencies), 0) AS avg_ms
FROM client_runs
