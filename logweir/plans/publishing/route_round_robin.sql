-- uses: accepted_events
SELECT request_id, event_pos, api_instance,
       row_number() OVER (PARTITION BY api_instance ORDER BY event_ts, request_id, event_pos) AS turn,
       (turn % 24)::INT AS target_partition
FROM accepted_events
