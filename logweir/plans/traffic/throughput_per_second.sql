-- uses: keyed_logs
SELECT source_key, time_bucket(INTERVAL 1 SECOND, created_at) AS second_start, count(*) AS n_rows
FROM keyed_logs
GROUP BY ALL
