-- uses: keyed_logs
WITH inserted AS (
    SELECT tenant_key, timezone('UTC', event_ts) AS own,
           max(own) OVER (PARTITION BY tenant_key ORDER BY created_at, row_id) AS newest
    FROM keyed_logs
    WHERE tenant_key IS NOT NULL
)
SELECT tenant_key,
       count(*) AS n_rows,
       count(*) FILTER (own < newest) AS out_of_order,
       max(date_diff('millisecond', own, newest)) AS max_behind_ms
FROM inserted
GROUP BY tenant_key
