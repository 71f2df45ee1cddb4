-- uses: keyed_logs
SELECT source_key,
       CASE WHEN publish_ms IS NULL THEN 'unknown'
            WHEN publish_ms < 0 THEN 'ahead'
            WHEN publish_ms < 1000 THEN 'second'
            WHEN publish_ms < 60000 THEN 'minute'
            WHEN publish_ms < 3600000 THEN 'hour'
            WHEN publish_ms < 86400000 THEN 'day'
            ELSE 'older' END AS band,
       count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_key) AS share_pct,
       min(publish_ms) AS min_delay_ms,
       max(publish_ms) AS max_delay_ms
FROM keyed_logs
GROUP BY 1, 2
