-- uses: distinct_messages
WITH RECURSIVE sized AS (
    SELECT partition_id, sequence_number, correlation_id, enqueued_at,
           body_bytes + 240 AS size_bytes, size_bytes > 1048576 AS oversize
    FROM distinct_messages
), queued AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY correlation_id ORDER BY enqueued_at, partition_id, sequence_number) AS place
    FROM sized
    WHERE NOT oversize AND correlation_id IS NOT NULL
), packed AS (
    SELECT partition_id, sequence_number, correlation_id, place, size_bytes AS filled, 0 AS pack
    FROM queued
    WHERE place = 1
    UNION ALL
    SELECT queued.partition_id, queued.sequence_number, queued.correlation_id, queued.place,
           if(filled + size_bytes <= 1048576, filled + size_bytes, size_bytes),
           if(filled + size_bytes <= 1048576, pack, pack + 1)
    FROM packed JOIN queued ON queued.correlation_id = packed.correlation_id AND queued.place = packed.place + 1
)
SELECT partition_id, sequence_number, sized.correlation_id, size_bytes, oversize,
       CASE WHEN NOT oversize THEN coalesce(pack, 0) END AS pack_no
FROM sized LEFT JOIN packed USING (partition_id, sequence_number)
