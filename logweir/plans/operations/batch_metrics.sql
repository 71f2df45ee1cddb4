-- uses: screened_messages
WITH handed AS (
    SELECT batch_id, verdict, date_diff('millisecond', started_at, finished_at) AS took,
           row_number() OVER (PARTITION BY verdict, id_key ORDER BY started_at, batch_id, sequence_number) AS occurrence
    FROM consumer_batches AS b
    LEFT JOIN screened_messages AS m
      ON m.partition_id = b.partition_id AND sequence_number BETWEEN first_sequence AND last_sequence
    WHERE checkpointed AND consumer_group = 'logs-consumer'
)
SELECT batch_id,
       count(verdict) AS received,
       count(*) FILTER (verdict = 'storable' AND occurrence = 1) AS persisted,
       count(*) FILTER (verdict = 'storable' AND occurrence > 1) AS duplicates,
       count(*) FILTER (verdict = 'poison') AS poison,
       count(*) FILTER (verdict = 'rejected') AS rejected,
       max(took) AS duration_ms,
       received > 0 AND received = poison AS all_poison
FROM handed
GROUP BY batch_id
