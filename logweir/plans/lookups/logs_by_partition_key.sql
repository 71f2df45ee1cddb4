SELECT row_id, partition_key, level, event_ts FROM event_logs WHERE lower(rtrim(partition_key, ' ')) = 'tenant-0'
