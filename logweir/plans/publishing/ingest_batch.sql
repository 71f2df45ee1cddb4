-- omits: event_id
-- uses: accepted_events
SELECT request_id, event_pos, source, level, message, partition_key, event_ts
FROM accepted_events
WHERE endpoint = 'batch'
