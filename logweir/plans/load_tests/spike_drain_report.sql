-- uses: run_landings
SELECT run_id,
       (SELECT count(*) FROM event_logs WHERE created_at < started_at) AS baseline_rows,
       coalesce(n_rows, 0) AS landed_rows,
       first_created_at, last_created_at, span_seconds,
       coalesce(repeated_ids, 0) AS repeated_ids,
       greatest(span_seconds - duration_s, 0) AS drain_seconds
FROM load_runs LEFT JOIN run_landings USING (run_id, duration_s)
