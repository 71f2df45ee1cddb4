-- uses: keyed_logs
SELECT source_key,
       count(*) AS n_rows,
       min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts,
       date_diff('second', timezone('UTC', first_event_ts), timezone('UTC', last_event_ts)) AS span_seconds,
       n_rows / nullif(span_seconds, 0) AS events_per_sec,
       count(*) FILTER (event_ts > TIMESTAMPTZ '2026-02-13 11:00:00+00') AS recent_rows
FROM keyed_logs
GROUP BY source_key
