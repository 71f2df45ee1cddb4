WITH seconds AS (
    SELECT run_id, time_bucket(INTERVAL 1 SECOND, started_at) AS second_start,
           sum(n_events) AS events,
           count(*) AS requests,
           count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS errors
    FROM request_samples
    GROUP BY ALL
)
SELECT run_id, second_start,
       (sum(events) OVER so_far)::BIGINT AS total_events,
       (sum(requests) OVER so_far)::BIGINT AS total_requests,
       (sum(errors) OVER so_far)::BIGINT AS total_errors,
       events / coalesce(date_diff('second', lag(second_start) OVER so_far, second_start), 1) AS interval_rate,
       total_events / (date_diff('second', min(second_start) OVER so_far, second_start) + 1) AS avg_rate
FROM seconds
WINDOW so_far AS (PARTITION BY run_id ORDER BY second_start)
