-- uses: screened_messages, checkpoints, keyed_logs
WITH fates AS (
    SELECT partition_id, deliveries AS copies,
           CASE WHEN verdict <> 'storable' THEN verdict
                WHEN id_key IN (SELECT id_key FROM keyed_logs) THEN 'stored'
                WHEN sequence_number <= checkpoint_sequence THEN 'lost'
                ELSE 'pending' END AS fate
    FROM screened_messages
    LEFT JOIN (SELECT * FROM checkpoints WHERE consumer_group = 'logs-consumer') USING (partition_id)
)
SELECT partition_id,
       sum(copies)::BIGINT AS deliveries,
       deliveries - count(*) AS repeats,
       count(*) FILTER (fate = 'poison') AS poison,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'stored') AS stored,
       count(*) FILTER (fate = 'lost') AS lost,
       count(*) FILTER (fate = 'pending') AS pending
FROM fates
GROUP BY partition_id
