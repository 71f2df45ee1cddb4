-- uses: run_landings
SELECT run_id, n_rows AS total_rows, distinct_ids, n_rows - distinct_ids AS duplicate_rows FROM run_landings
