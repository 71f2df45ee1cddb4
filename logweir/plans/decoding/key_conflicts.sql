-- uses: screened_messages, keyed_logs
WITH oldest AS (
    SELECT *, count(*) OVER (PARTITION BY id_key) AS stored_rows
    FROM keyed_logs
    QUALIFY row_id = min(row_id) OVER (PARTITION BY id_key)
)
SELECT m.partition_id, m.sequence_number, m.event_id, stored_rows, row_id AS stored_row_id,
       m.source = s.source AND m.level = s.level AND m.message = s.message AND m.event_ts = s.event_ts
           AND m.partition_key IS NOT DISTINCT FROM s.partition_key AS same_payload
FROM screened_messages AS m JOIN oldest AS s USING (id_key)
WHERE verdict = 'storable'
