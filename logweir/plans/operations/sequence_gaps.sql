-- uses: distinct_messages
SELECT partition_id,
       sequence_number + 1 AS gap_start,
       lead(sequence_number) OVER log - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing,
       enqueued_at AS before_at,
       lead(enqueued_at) OVER log AS after_at
FROM distinct_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY sequence_number)
QUALIFY missing > 0
