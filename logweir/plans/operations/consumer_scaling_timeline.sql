WITH attempts AS (
    SELECT *, lag(worker) OVER (PARTITION BY consumer_group, partition_id ORDER BY started_at, batch_id) AS previous
    FROM consumer_batches
)
SELECT consumer_group, time_bucket(INTERVAL 1 MINUTE, started_at) AS minute_start,
       count(*) AS batches,
       count(*) FILTER (NOT checkpointed) AS failed_batches,
       count(DISTINCT worker) AS workers,
       count(DISTINCT partition_id) AS n_partitions,
       coalesce(sum(greatest(last_sequence - first_sequence + 1, 0)) FILTER (checkpointed), 0)::BIGINT
           AS positions_done,
       count(*) FILTER (worker <> previous) AS handovers
FROM attempts
GROUP BY ALL
