-- uses: screened_messages, first_records
SELECT event_id, partition_id, sequence_number, enqueued_at, copies.messages, copies.deliveries, copies.payloads
FROM first_records
JOIN (
    SELECT id_key,
           count(*) AS messages,
           sum(deliveries)::BIGINT AS deliveries,
           count(DISTINCT (source, level, message, partition_key, event_ts)) AS payloads
    FROM screened_messages
    WHERE verdict = 'storable'
    GROUP BY id_key
) AS copies USING (id_key)
