SELECT row_id, level, message, event_ts FROM event_logs WHERE lower(rtrim(level, ' ')) = 'error'
