-- uses: screened_messages
SELECT partition_id, sequence_number, source, level, message, partition_key
FROM screened_messages
WHERE verdict <> 'poison'
