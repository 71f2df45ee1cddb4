SELECT * FROM event_logs
UNION ALL BY NAME
SELECT *, 'legacy_' || row_id AS event_id FROM legacy_logs
