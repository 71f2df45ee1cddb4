-- uses: distinct_messages, checkpoints
WITH offered AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM consumer_batches)) AS consumer_group,
           partition_id, sequence_number, enqueued_at, body_bytes
    FROM distinct_messages
), marked AS (
    SELECT *, checkpoint_sequence IS NULL OR sequence_number > checkpoint_sequence AS waits
    FROM offered LEFT JOIN checkpoints USING (consumer_group, partition_id)
)
SELECT consumer_group, partition_id, checkpoint_sequence,
       max(sequence_number) AS head_sequence,
       count(*) FILTER (waits) AS lag_messages,
       coalesce(sum(body_bytes) FILTER (waits), 0)::BIGINT AS lag_bytes,
       coalesce(date_diff('second', min(enqueued_at) FILTER (waits), TIMESTAMPTZ '2026-02-13 12:00:00+00'), 0)
           AS lag_seconds
FROM marked
GROUP BY ALL
