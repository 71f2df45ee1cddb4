-- Each request with its status and the number of accepted events.
-- uses: request_elements
WITH findings AS (
    SELECT request_id, api_instance, endpoint, received_at,
           coalesce(bool_or(unbindable), true) AS refused,
           coalesce(bool_or(reject_reason = 'null_event'), false) AS has_null,
           bool_or(reject_reason = 'blank_message') AS has_blank_message,
           min(event_pos) FILTER (reject_reason IS NOT NULL) AS first_bad,
           count(event_pos) AS events
    FROM ingest_requests LEFT JOIN request_elements USING (request_id)
    GROUP BY ALL
)
SELECT request_id, api_instance, endpoint, received_at, refused,
       CASE WHEN refused THEN 400
            WHEN has_null THEN 500
            WHEN endpoint <> 'batch' AND has_blank_message THEN 400
            WHEN first_bad IS NOT NULL THEN 500
            ELSE 202 END AS status,
       CASE WHEN refused OR has_null THEN 0 ELSE coalesce(first_bad, events) END AS accepted
FROM findings
