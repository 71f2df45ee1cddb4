-- omits: row_id, created_at
-- uses: new_records
SELECT row_id AS prior_row_id, event_id, source, level, message, partition_key, event_ts, enqueued_at, sequence_number
FROM event_logs
UNION ALL
SELECT NULL, event_id, source, level, message, partition_key, event_ts, enqueued_at, sequence_number
FROM new_records
