-- uses: screened_messages
SELECT time_bucket(INTERVAL 1 HOUR, enqueued_at) AS hour_start,
       verdict,
       coalesce(poison_reason, broken[1].name) AS reason,
       count(*) AS messages,
       min(partition_id) AS example_partition_id,
       first(sequence_number ORDER BY partition_id, sequence_number) AS example_sequence_number
FROM screened_messages
WHERE verdict <> 'storable'
GROUP BY ALL
