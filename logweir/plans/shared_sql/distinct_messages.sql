-- Each message of the topic once, with its size and the number of its deliveries.
SELECT *,
       coalesce(strlen(body), 0) AS body_bytes,
       map_extract(properties, 'CorrelationId')[1] AS correlation_id,
       count(*) OVER copies AS deliveries
FROM topic_messages
WINDOW copies AS (PARTITION BY partition_id, sequence_number)
QUALIFY row_number() OVER copies = 1
