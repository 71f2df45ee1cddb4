-- uses: screened_messages, checkpoints, keyed_logs
SELECT partition_id, sequence_number,
       CASE WHEN verdict <> 'poison' THEN event_id END AS event_id,
       CASE WHEN verdict <> 'storable' THEN verdict
            WHEN id_key IN (SELECT id_key FROM keyed_logs) THEN 'duplicate'
            WHEN row_number() OVER arrival > 1 THEN 'duplicate'
            ELSE 'inserted' END AS outcome
FROM screened_messages
LEFT JOIN (SELECT * FROM checkpoints WHERE consumer_group = 'logs-consumer') USING (partition_id)
WHERE sequence_number > checkpoint_sequence
   OR checkpoint_sequence IS NULL AND enqueued_at >= TIMESTAMPTZ '2026-02-13 10:00:00+00'
WINDOW arrival AS (PARTITION BY verdict, id_key ORDER BY enqueued_at, partition_id, sequence_number)
