-- uses: run_landings
SELECT run_id,
       coalesce(sum(n_events), 0)::BIGINT AS sent,
       coalesce(sum(n_events) FILTER (status BETWEEN 200 AND 299), 0)::BIGINT AS acknowledged,
       coalesce(sum(n_events) FILTER (status IS NULL), 0)::BIGINT AS unanswered,
       coalesce(max(distinct_ids), 0) AS stored,
       greatest(acknowledged - stored, 0) AS missing,
       CASE WHEN missing > 0 THEN 'short'
            WHEN stored > acknowledged + unanswered THEN 'surplus'
            ELSE 'complete' END AS verdict
FROM load_runs LEFT JOIN request_samples USING (run_id) LEFT JOIN run_landings USING (run_id)
GROUP BY run_id
