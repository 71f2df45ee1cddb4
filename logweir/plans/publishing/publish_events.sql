-- omits: correlation_id, send_no
SELECT row_id, partition_key AS broker_key, event_id, source, level, message, partition_key, event_ts
FROM event_logs
WHERE NOT regexp_full_match(message, '[\t-\r\x{85}\p{Z}]*')
