-- uses: run_rows
SELECT run_id,
       count(*) AS n_rows,
       min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts,
       date_diff('second', timezone('UTC', first_event_ts), timezone('UTC', last_event_ts)) AS span_seconds,
       n_rows / nullif(span_seconds, 0) AS events_per_sec
FROM run_rows
GROUP BY run_id
