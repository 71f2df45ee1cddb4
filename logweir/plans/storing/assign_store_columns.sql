-- omits: row_id, created_at
-- uses: first_records
SELECT event_id, timezone('UTC', event_ts)::DATE AS event_date FROM first_records
