-- The mean of each resource, metric and minute, and the trailing means of those.
WITH minutes AS (
    SELECT resource, metric, time_bucket(INTERVAL 1 MINUTE, sampled_at) AS minute_start, avg(pct) AS minute_avg
    FROM (SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(pct))
    GROUP BY ALL
)
SELECT *,
       avg(minute_avg) OVER five AS avg_5m, count(*) OVER five AS minutes_5m,
       avg(minute_avg) OVER ten AS avg_10m, count(*) OVER ten AS minutes_10m
FROM minutes
WINDOW five AS (PARTITION BY resource, metric ORDER BY minute_start RANGE INTERVAL 4 MINUTE PRECEDING),
       ten AS (PARTITION BY resource, metric ORDER BY minute_start RANGE INTERVAL 9 MINUTE PRECEDING)
