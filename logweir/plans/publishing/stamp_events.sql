-- uses: accepted_events
SELECT request_id, event_pos,
       concat_ws('-', digest[1:8], digest[9:12], '3' || digest[14:16], '8' || digest[18:20], digest[21:32]) AS event_id,
       event_ts
FROM (SELECT *, md5(concat_ws(':', 'event', request_id, event_pos)) AS digest FROM accepted_events)
