-- uses: request_elements, judged_requests
SELECT request_id, event_pos, source, level, message, partition_key, reject_reason, event_pos < accepted AS queued
FROM request_elements JOIN judged_requests USING (request_id)
WHERE NOT refused
