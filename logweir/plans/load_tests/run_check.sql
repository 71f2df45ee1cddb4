-- uses: run_rows
SELECT run_id,
       count(*) AS n_rows,
       (sum(latency_ms) // count(*))::BIGINT AS avg_ms,
       date_diff('second', timezone('UTC', min(event_ts)), timezone('UTC', max(created_at))) AS wall_seconds
FROM run_rows
GROUP BY run_id
