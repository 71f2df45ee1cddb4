-- uses: distinct_messages
WITH attempts AS (
    SELECT consumer_group, partition_id, count(*) AS batches, count(*) FILTER (NOT checkpointed) AS failed_batches
    FROM consumer_batches
    GROUP BY ALL
), handed AS (
    SELECT consumer_group, b.partition_id, sequence_number, count(*) AS times
    FROM consumer_batches AS b
    JOIN distinct_messages AS m
      ON m.partition_id = b.partition_id AND sequence_number BETWEEN first_sequence AND last_sequence
    GROUP BY ALL
)
SELECT consumer_group, partition_id, batches, failed_batches,
       count(times) AS delivered,
       count(*) FILTER (times > 1) AS redelivered,
       coalesce(sum(times - 1), 0)::BIGINT AS extra_deliveries,
       coalesce(max(times), 0) AS max_deliveries
FROM attempts LEFT JOIN handed USING (consumer_group, partition_id)
GROUP BY ALL
