-- uses: run_rows
WITH points AS (
    SELECT run_id, duration_s, date_diff('millisecond', started_at, enqueued_at) / 1000 AS x, lag_ms AS y
    FROM run_rows
    WHERE enqueued_at >= started_at AND enqueued_at < started_at + to_seconds(duration_s)
), lines AS (
    SELECT run_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY run_id
    HAVING count(DISTINCT x) >= 3
)
SELECT run_id,
       count(*) AS n_rows,
       intercept AS start_lag_ms,
       slope AS growth_ms_per_s,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_ms,
       intercept + slope * duration_s AS end_lag_ms
FROM points LEFT JOIN lines USING (run_id)
GROUP BY run_id, intercept, slope, duration_s
