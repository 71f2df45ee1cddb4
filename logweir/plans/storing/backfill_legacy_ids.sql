SELECT row_id, 'legacy_' || row_id AS event_id, source, level, message, partition_key, event_ts,
       NULL::TIMESTAMPTZ AS enqueued_at, created_at, NULL::BIGINT AS sequence_number
FROM legacy_logs
