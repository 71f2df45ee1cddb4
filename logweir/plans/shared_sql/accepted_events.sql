-- Each accepted event with its place among those of its instance and tick.
-- uses: request_elements, judged_requests
SELECT request_id, event_pos, api_instance, endpoint, source, level, message, partition_key,
       received_at AS event_ts,
       strlen(message) > 1048576 AS oversize,
       time_bucket(INTERVAL 100 MILLISECOND, received_at) AS tick_start,
       row_number() OVER (PARTITION BY api_instance, tick_start ORDER BY received_at, request_id, event_pos) - 1
           AS place
FROM request_elements JOIN judged_requests USING (request_id)
WHERE event_pos < accepted
