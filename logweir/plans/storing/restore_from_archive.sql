-- uses: first_records, keyed_logs
WITH compared AS (
    SELECT id_key, r.enqueued_at,
           count(row_id) AS live_rows,
           bool_or(r.source = s.source AND r.level = s.level AND r.message = s.message AND r.event_ts = s.event_ts
                   AND r.partition_key IS NOT DISTINCT FROM s.partition_key) AS agrees
    FROM first_records AS r LEFT JOIN keyed_logs AS s USING (id_key)
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 HOUR, enqueued_at) AS hour_start,
       count(*) AS restored,
       count(*) FILTER (live_rows = 0) AS missing_live,
       count(*) FILTER (agrees) AS identical,
       restored - missing_live - identical AS different
FROM compared
GROUP BY 1
