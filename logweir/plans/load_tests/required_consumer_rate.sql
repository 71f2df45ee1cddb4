-- uses: run_rows
WITH seconds AS (
    SELECT run_id, epoch_us(enqueued_at) // 1000000 AS at_second, count(*) AS arrivals,
           sum(count(*)) OVER (PARTITION BY run_id ORDER BY min(enqueued_at)) AS so_far
    FROM run_rows
    WHERE enqueued_at IS NOT NULL
    GROUP BY 1, 2
), stretches AS (
    SELECT a.run_id, unnest([2, 30]) AS target_seconds,
           b.so_far - a.so_far + a.arrivals AS arrived, b.at_second - a.at_second + 1 AS length
    FROM seconds AS a JOIN seconds AS b ON a.run_id = b.run_id AND a.at_second <= b.at_second
), rated AS (
    SELECT *, max(ceil(arrived / (length + target_seconds))) OVER (PARTITION BY run_id, target_seconds) AS rate
    FROM stretches
)
SELECT run_id, target_seconds,
       max(arrived)::BIGINT AS n_rows,
       max(rate)::BIGINT AS required_rate,
       greatest(max(arrived - rate * length), 0)::BIGINT AS peak_backlog
FROM rated
GROUP BY run_id, target_seconds
