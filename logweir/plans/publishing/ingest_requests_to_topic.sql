-- omits: correlation_id, event_id
-- uses: sendable_events
SELECT request_id, event_pos, source, level, message, partition_key, event_ts FROM sendable_events
