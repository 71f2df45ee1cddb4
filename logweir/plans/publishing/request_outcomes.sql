-- uses: judged_requests
SELECT request_id, status, accepted FROM judged_requests
