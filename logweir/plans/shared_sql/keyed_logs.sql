-- The store with its comparison keys and delays.
SELECT *,
       lower(rtrim(event_id, ' ')) AS id_key,
       lower(rtrim(source, ' ')) AS source_key,
       lower(rtrim(partition_key, ' ')) AS tenant_key,
       date_diff('millisecond', timezone('UTC', event_ts), timezone('UTC', created_at)) AS latency_ms,
       date_diff('millisecond', timezone('UTC', event_ts), timezone('UTC', enqueued_at)) AS publish_ms,
       date_diff('millisecond', timezone('UTC', enqueued_at), timezone('UTC', created_at)) AS lag_ms
FROM event_logs
