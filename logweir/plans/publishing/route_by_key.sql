-- omits: target_partition, partition_pos
SELECT row_id, partition_key,
       CASE WHEN partition_key IS NOT NULL
            THEN row_number() OVER (PARTITION BY partition_key ORDER BY event_ts, row_id) END AS key_order
FROM event_logs
