-- omits: correlation_id
-- uses: accepted_events
SELECT request_id, event_pos, api_instance, tick_start,
       place // 500 AS batch_no,
       (place % 500)::INT AS slot,
       (count(*) OVER (PARTITION BY api_instance, tick_start, place // 500))::INT AS batch_size
FROM accepted_events
