-- uses: minute_windows
SELECT resource, metric, minute_start, minute_avg, avg_5m, avg_10m, avg_5m > 70 AS is_high, avg_10m < 30 AS is_low
FROM minute_windows
