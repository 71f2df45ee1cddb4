SELECT * FROM event_logs WHERE event_ts > TIMESTAMPTZ '2026-02-13 11:00:00+00' AND created_at IS NOT NULL
