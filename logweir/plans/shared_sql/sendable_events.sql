-- The accepted events whose record fits a send. Every id has 36 characters, and every time 27.
-- uses: accepted_events
SELECT *,
       240 + strlen(json_object('Id', repeat('0', 36), 'Timestamp', repeat('0', 27), 'Source', source, 'Level', level,
                                'Message', message, 'PartitionKey', partition_key, 'Metadata', NULL)) AS size_bytes
FROM accepted_events
WHERE size_bytes <= 1048576
