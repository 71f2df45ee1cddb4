-- uses: run_rows
SELECT * FROM event_logs SEMI JOIN run_rows USING (row_id)
