-- uses: run_rows
SELECT run_id, time_bucket(INTERVAL 10 SECOND, created_at) AS bucket_start,
       count(*) AS n_rows, count(*) / 10 AS events_per_sec
FROM run_rows
GROUP BY ALL
