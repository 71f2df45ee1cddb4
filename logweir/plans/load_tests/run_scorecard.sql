-- uses: run_rows
WITH crowded AS (
    SELECT *,
           count(created_at) OVER (PARTITION BY run_id, date_trunc('second', created_at)) AS insert_second,
           count(created_at) OVER (PARTITION BY run_id, date_trunc('minute', created_at)) AS insert_minute,
           count(enqueued_at) OVER (PARTITION BY run_id, date_trunc('second', enqueued_at)) AS enqueue_second,
           count(enqueued_at) OVER (PARTITION BY run_id, date_trunc('minute', enqueued_at)) AS enqueue_minute
    FROM run_rows
)
SELECT run_id,
       count(*) AS n_rows,
       max(insert_second) AS insert_peak_second,
       max(insert_minute) / 60 AS insert_peak_minute_rate,
       date_diff('second', min(created_at), max(created_at)) AS insert_span_s,
       count(*) / nullif(insert_span_s, 0) AS insert_avg_rate,
       nullif(max(enqueue_second), 0) AS enqueue_peak_second,
       nullif(max(enqueue_minute), 0) / 60 AS enqueue_peak_minute_rate,
       date_diff('second', min(enqueued_at), max(enqueued_at)) AS enqueue_span_s,
       count(enqueued_at) / nullif(enqueue_span_s, 0) AS enqueue_avg_rate,
       insert_span_s - enqueue_span_s AS drain_s,
       (sum(lag_ms) // nullif(count(lag_ms), 0))::BIGINT AS avg_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM crowded
GROUP BY run_id
