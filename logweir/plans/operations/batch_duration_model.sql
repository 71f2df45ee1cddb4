WITH points AS (
    SELECT consumer_group, last_sequence - first_sequence + 1 AS x,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1000 AS y
    FROM consumer_batches
    WHERE checkpointed AND finished_at IS NOT NULL AND last_sequence >= first_sequence
), lines AS (
    SELECT consumer_group, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY consumer_group
    HAVING count(DISTINCT x) >= 2
)
SELECT consumer_group,
       count(*) AS batches,
       intercept AS fixed_ms,
       slope AS per_message_ms,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_ms,
       intercept + slope * 2000 AS full_batch_ms
FROM points LEFT JOIN lines USING (consumer_group)
GROUP BY consumer_group, intercept, slope
