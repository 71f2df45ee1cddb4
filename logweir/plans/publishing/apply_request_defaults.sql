-- uses: accepted_events
SELECT request_id, event_pos, source, level FROM accepted_events
