-- What a consumer that starts with an empty store does with each partition's messages.
-- uses: screened_messages, first_records
SELECT partition_id,
       count(*) AS messages,
       min(sequence_number) AS first_sequence,
       max(sequence_number) AS last_sequence,
       count(first_records.id_key) AS stored,
       count(*) FILTER (screened_messages.verdict <> 'storable') AS quarantined,
       messages - stored - quarantined AS duplicates
FROM screened_messages LEFT JOIN first_records USING (partition_id, sequence_number)
GROUP BY partition_id
