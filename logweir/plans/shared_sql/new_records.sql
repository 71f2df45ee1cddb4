-- The first record of each id that the store lacks.
-- uses: first_records, keyed_logs
SELECT * FROM first_records ANTI JOIN keyed_logs USING (id_key)
