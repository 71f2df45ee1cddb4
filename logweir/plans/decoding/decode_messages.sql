-- uses: screened_messages
SELECT partition_id, sequence_number, event_id, source, level, message, partition_key, event_ts, enqueued_at
FROM screened_messages
WHERE verdict <> 'poison'
