-- Each load test with the totals and sorted latencies of its samples.
SELECT run_id, test_type, store_tier, load_runs.started_at, duration_s,
       count(sample_id) AS requests,
       coalesce(sum(n_events), 0)::BIGINT AS events_sent,
       count(sample_id) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS errors,
       CASE WHEN duration_s > 0 THEN requests / duration_s END AS requests_per_sec,
       CASE WHEN duration_s > 0 THEN events_sent / duration_s END AS events_per_sec,
       list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
FROM load_runs LEFT JOIN request_samples USING (run_id)
GROUP BY run_id, test_type, store_tier, load_runs.started_at, duration_s
