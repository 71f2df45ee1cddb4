-- uses: screened_messages
SELECT partition_id, sequence_number, poison_reason, body FROM screened_messages WHERE verdict = 'poison'
