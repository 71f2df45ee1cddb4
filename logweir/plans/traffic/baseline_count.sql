SELECT count(*) AS baseline_rows FROM event_logs
