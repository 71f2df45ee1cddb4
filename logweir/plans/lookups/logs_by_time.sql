SELECT (row_number() OVER (ORDER BY event_ts DESC, event_id, row_id))::INT AS place,
       row_id, event_id, source, level, message, partition_key, event_ts
FROM event_logs
WHERE event_ts >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-02-13 11:00:00+00'
QUALIFY place <= 1000
