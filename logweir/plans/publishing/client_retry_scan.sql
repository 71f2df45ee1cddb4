-- uses: judged_requests
SELECT request_id,
       lag(request_id) OVER alike AS previous_request_id,
       date_diff('millisecond', lag(received_at) OVER alike, received_at) AS delay_ms,
       accepted AS doubled_events
FROM ingest_requests JOIN judged_requests USING (request_id, endpoint, received_at)
WHERE body IS NOT NULL
WINDOW alike AS (PARTITION BY endpoint, body ORDER BY received_at, request_id)
QUALIFY received_at <= lag(received_at) OVER alike + INTERVAL 60 SECOND
