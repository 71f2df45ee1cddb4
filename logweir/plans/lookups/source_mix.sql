-- uses: keyed_logs
SELECT source_key,
       count(*) AS n_rows,
       100 * count(*) / (SELECT count(*) FROM keyed_logs) AS share_pct,
       count(DISTINCT tenant_key) AS distinct_keys,
       (SELECT count(DISTINCT tenant_key) FROM keyed_logs) AS all_distinct_keys
FROM keyed_logs
GROUP BY source_key
