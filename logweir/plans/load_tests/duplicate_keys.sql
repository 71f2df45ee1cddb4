-- uses: run_landings
SELECT run_id, repeated_ids FROM run_landings
