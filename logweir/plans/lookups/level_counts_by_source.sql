-- uses: keyed_logs
WITH counts AS (
    SELECT source_key, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start,
           lower(rtrim(level, ' ')) AS level_key, count(*) AS n_rows
    FROM keyed_logs
    GROUP BY ALL
)
SELECT this.*,
       100 * this.n_rows / sum(this.n_rows) OVER (PARTITION BY this.source_key, this.hour_start) AS share_pct,
       this.n_rows - coalesce(earlier.n_rows, 0) AS change_rows
FROM counts AS this
LEFT JOIN counts AS earlier
  ON earlier.source_key = this.source_key AND earlier.level_key = this.level_key
 AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
