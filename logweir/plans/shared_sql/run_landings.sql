-- The rows, ids and insert span of each run that has rows.
-- uses: run_rows
SELECT run_id, duration_s,
       sum(copies)::BIGINT AS n_rows,
       count(*) AS distinct_ids,
       count(*) FILTER (copies > 1) AS repeated_ids,
       min(earliest) AS first_created_at,
       max(latest) AS last_created_at,
       date_diff('second', first_created_at, last_created_at) AS span_seconds
FROM (
    SELECT run_id, duration_s, id_key, count(*) AS copies, min(created_at) AS earliest, max(created_at) AS latest
    FROM run_rows
    GROUP BY ALL
)
GROUP BY run_id, duration_s
