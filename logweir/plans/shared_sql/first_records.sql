-- The first storable record of each business id.
-- uses: screened_messages
SELECT *
FROM screened_messages
WHERE verdict = 'storable'
QUALIFY row_number() OVER (PARTITION BY id_key ORDER BY enqueued_at, partition_id, sequence_number) = 1
