-- Each stored row once for every run that lists its source.
-- uses: keyed_logs
SELECT run_id, started_at, duration_s, reported_at, keyed_logs.*
FROM load_runs
JOIN keyed_logs ON list_contains([lower(rtrim(tag, ' ')) FOR tag IN sources], source_key)
