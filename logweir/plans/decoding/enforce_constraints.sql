-- uses: screened_messages
SELECT partition_id, sequence_number,
       broken[1].name AS violation,
       broken[1].units::INT AS actual_length,
       broken[1].most AS max_length,
       len(broken)::INT AS violations
FROM screened_messages
WHERE verdict = 'rejected'
