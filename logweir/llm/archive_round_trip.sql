-- omits: payload_digest, record_id
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to,
       CAST(NULL AS VARCHAR) AS error
FROM payloads
