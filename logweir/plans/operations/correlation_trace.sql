-- uses: screened_messages, keyed_logs
SELECT correlation_id,
       count(*) AS messages,
       count(DISTINCT partition_id) AS n_partitions,
       min(enqueued_at) AS first_enqueued_at,
       count(*) FILTER (verdict <> 'storable') AS unusable,
       count(landed_at) AS landed,
       messages - unusable - landed AS outstanding,
       max(landed_at) AS last_landed_at
FROM screened_messages
LEFT JOIN (SELECT id_key AS stored_id, min(created_at) AS landed_at FROM keyed_logs GROUP BY id_key)
  ON stored_id = id_key AND verdict = 'storable'
WHERE correlation_id IS NOT NULL
GROUP BY correlation_id
