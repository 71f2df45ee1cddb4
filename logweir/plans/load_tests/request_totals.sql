-- uses: client_runs
SELECT run_id, requests, events_sent, errors, requests_per_sec, events_per_sec FROM client_runs
