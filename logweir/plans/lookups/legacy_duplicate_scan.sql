SELECT row_id,
       first(row_id) OVER inserted AS original_row_id,
       count(*) OVER same_event AS copies,
       date_diff('millisecond', first(created_at) OVER inserted, created_at) AS delay_ms
FROM legacy_logs
WINDOW same_event AS (PARTITION BY source, level, message, partition_key, event_ts),
       inserted AS (PARTITION BY source, level, message, partition_key, event_ts ORDER BY created_at, row_id)
QUALIFY row_id <> original_row_id
