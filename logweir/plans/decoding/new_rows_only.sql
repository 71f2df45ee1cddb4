-- uses: new_records
SELECT event_id, source, level, message, partition_key, event_ts, enqueued_at, sequence_number, partition_id
FROM new_records
