-- uses: screened_messages, keyed_logs
WITH letters AS (
    SELECT *, verdict = 'rejected' AND broken[1].name <> 'event_id' AS repairable
    FROM screened_messages
    WHERE verdict <> 'storable'
), repaired AS (
    SELECT *,
           CASE WHEN repairable THEN list_transform(
               [(source, 100), (level, 50), (partition_key, 100)],
               lambda field: left(field[1], len(list_filter(
                   range(1, field[2] + 1),
                   lambda n: length(regexp_replace(left(field[1], n), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= field[2]
               )))) END AS labels
    FROM letters
)
SELECT partition_id, sequence_number,
       CASE WHEN NOT repairable THEN 'dead'
            WHEN id_key IN (SELECT id_key FROM keyed_logs) THEN 'duplicate'
            WHEN row_number() OVER arrival > 1 THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       CASE WHEN repairable THEN event_id END AS event_id,
       labels[1] AS source, labels[2] AS level, labels[3] AS partition_key
FROM repaired
WINDOW arrival AS (PARTITION BY repairable, id_key ORDER BY enqueued_at, partition_id, sequence_number)
