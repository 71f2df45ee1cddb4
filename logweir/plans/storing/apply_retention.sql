-- uses: distinct_messages
SELECT partition_id,
       count(*) FILTER (stays) AS kept,
       count(*) FILTER (NOT stays) AS expired,
       coalesce(sum(body_bytes) FILTER (NOT stays), 0)::BIGINT AS expired_bytes,
       min(sequence_number) FILTER (stays) AS first_kept_sequence,
       min(enqueued_at) FILTER (stays) AS oldest_kept_at
FROM (SELECT *, enqueued_at >= TIMESTAMPTZ '2026-02-12 12:00:00+00' AS stays FROM distinct_messages)
GROUP BY partition_id
