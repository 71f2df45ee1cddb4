-- uses: run_rows
SELECT run_id, source_key,
       count(*) AS n_rows,
       min(created_at) AS first_created_at,
       max(created_at) AS last_created_at,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS run_share_pct
FROM run_rows
GROUP BY run_id, source_key
