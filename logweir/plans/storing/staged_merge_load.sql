-- uses: new_records
SELECT timezone('UTC', enqueued_at)::DATE AS load_date,
       event_id, source, level, message, partition_key, event_ts, enqueued_at, sequence_number
FROM new_records
