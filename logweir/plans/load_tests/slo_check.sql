-- uses: client_runs
WITH limits (test_type, criterion, limit_value) AS (
    VALUES ('steady', 'avg_ms', 500), ('steady', 'p90_ms', 1000), ('steady', 'error_pct', 5),
           ('spike', 'avg_ms', 1000), ('spike', 'p90_ms', 3000), ('spike', 'error_pct', 10)
), checked AS (
    SELECT run_id, criterion,
           CASE criterion WHEN 'avg_ms' THEN list_avg(latencies)
                          WHEN 'p90_ms' THEN latencies[len(latencies) * 9 // 10 + 1]
                          ELSE 100 * errors / nullif(requests, 0) END AS observed,
           limit_value::DOUBLE AS limit_value,
           coalesce(observed > limit_value, false) AS breached
    FROM client_runs JOIN limits USING (test_type)
)
SELECT *, bool_or(breached) OVER (PARTITION BY run_id) AS run_failed FROM checked
