-- The saved position of each consumer group in each partition.
SELECT consumer_group, partition_id, max(last_sequence) AS checkpoint_sequence
FROM consumer_batches
WHERE checkpointed
GROUP BY ALL
