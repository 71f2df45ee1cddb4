-- uses: run_landings
WITH periods AS (
    SELECT run_id, started_at, greatest(started_at + to_seconds(duration_s), last_created_at) AS ended_at
    FROM load_runs LEFT JOIN run_landings USING (run_id, duration_s)
), covered AS (
    SELECT *, avg(pct) OVER (PARTITION BY run_id, tier, metric, resource) AS resource_pct
    FROM periods
    JOIN (SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(pct)) ON sampled_at BETWEEN started_at AND ended_at
)
SELECT run_id, tier, metric,
       count(*) AS readings,
       count(DISTINCT resource) AS resources,
       avg(pct) AS avg_pct,
       max(pct) AS max_pct,
       count(DISTINCT resource) FILTER (resource_pct > 70) AS busy_resources
FROM covered
GROUP BY ALL
