-- uses: keyed_logs
SELECT row_id, CASE WHEN row_id = kept_row_id THEN 'kept' ELSE 'removed' END AS outcome, kept_row_id,
       event_id, source, level, message, partition_key, event_ts, enqueued_at, created_at, sequence_number
FROM (SELECT *, first(row_id) OVER (PARTITION BY id_key ORDER BY created_at, row_id) AS kept_row_id FROM keyed_logs)
