-- uses: run_landings
SELECT run_id, n_rows, first_created_at, last_created_at, span_seconds FROM run_landings
