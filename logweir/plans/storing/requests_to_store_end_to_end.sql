-- omits: event_id
-- uses: accepted_events
SELECT source, level, message, partition_key, event_ts
FROM accepted_events
WHERE NOT oversize
  AND length(regexp_replace(source, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 100
  AND length(regexp_replace(level, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 50
  AND length(regexp_replace(coalesce(partition_key, ''), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 100
