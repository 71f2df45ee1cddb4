-- uses: run_landings
SELECT run_id, duration_s, n_rows, first_created_at, last_created_at, span_seconds,
       greatest(span_seconds - duration_s, 0) AS drain_seconds
FROM run_landings
