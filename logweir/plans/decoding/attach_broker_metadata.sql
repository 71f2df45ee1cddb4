-- uses: screened_messages
SELECT partition_id, sequence_number, event_id, enqueued_at FROM screened_messages WHERE verdict <> 'poison'
