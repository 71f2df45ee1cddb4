-- omits: row_id, enqueued_at, sequence_number
-- uses: new_records
SELECT id_key, 1::BIGINT AS stored_rows FROM new_records
