-- uses: minute_windows
WITH RECURSIVE flagged AS MATERIALIZED (
    SELECT resource, minute_start,
           if(avg_5m > 70, 'scale_out', 'scale_in') AS alert,
           if(avg_5m > 70, avg_5m, avg_10m) AS window_avg,
           minute_start + to_minutes(if(avg_5m > 70, 5, 10)) AS quiet_until
    FROM minute_windows
    WHERE metric = 'cpu' AND (avg_5m > 70 OR avg_10m < 30)
), raised AS (
    SELECT resource, min(minute_start) AS minute_start, arg_min(quiet_until, minute_start) AS resumes_at,
           1::BIGINT AS alert_no
    FROM flagged
    GROUP BY resource
    UNION ALL
    SELECT raised.resource, min(flagged.minute_start), arg_min(quiet_until, flagged.minute_start), alert_no + 1
    FROM raised JOIN flagged ON flagged.resource = raised.resource AND flagged.minute_start >= resumes_at
    GROUP BY raised.resource, alert_no
)
SELECT resource, minute_start, alert, window_avg, alert_no FROM raised JOIN flagged USING (resource, minute_start)
