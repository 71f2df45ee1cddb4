-- uses: keyed_logs
SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows,
       count(*) AS distinct_ids,
       total_rows - distinct_ids AS surplus_rows,
       count(*) FILTER (copies > 1) AS repeated_ids,
       coalesce(max(copies), 0) AS max_copies
FROM (SELECT count(*) AS copies FROM keyed_logs GROUP BY id_key)
