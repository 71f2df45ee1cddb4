-- omits: correlation_id, send_no, event_id
-- uses: sendable_events
SELECT request_id, event_pos,
       CASE WHEN event_ts < TIMESTAMPTZ '2026-02-13 00:00:00+00' THEN 1 ELSE 2 END AS load_no,
       size_bytes, NULL::VARCHAR AS broker_key, source, level, message, partition_key, event_ts
FROM sendable_events
