WITH minutes AS (
    SELECT minute_start, hour(timezone('UTC', minute_start)) AS hour_of_day, count(row_id) AS n_rows,
           minute_start < TIMESTAMPTZ '2026-02-13 00:00:00+00' AS trains
    FROM range(TIMESTAMPTZ '2026-02-09 00:00:00+00', TIMESTAMPTZ '2026-02-13 12:00:00+00', INTERVAL 1 MINUTE)
        AS calendar (minute_start)
    LEFT JOIN event_logs ON time_bucket(INTERVAL 1 MINUTE, created_at) = minute_start
    GROUP BY minute_start
), baseline AS (
    SELECT hour_of_day, median(n_rows) AS expected_rows, greatest(mad(n_rows::DOUBLE), 1) AS spread
    FROM minutes
    WHERE trains
    GROUP BY hour_of_day
)
SELECT minute_start, n_rows, expected_rows, spread,
       (n_rows - expected_rows) / spread AS score,
       CASE WHEN score > 5 THEN 'surge' WHEN score < -5 THEN 'stall' ELSE 'normal' END AS verdict
FROM minutes JOIN baseline USING (hour_of_day)
WHERE NOT trains
