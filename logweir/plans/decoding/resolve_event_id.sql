-- uses: screened_messages
SELECT partition_id, sequence_number, event_id, id_origin FROM screened_messages WHERE verdict <> 'poison'
