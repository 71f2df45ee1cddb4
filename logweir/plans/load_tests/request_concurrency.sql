WITH flights AS (
    SELECT run_id, started_at, started_at + to_milliseconds(latency_ms) AS ended_at, latency_ms
    FROM request_samples
    WHERE latency_ms > 0
), levels AS (
    SELECT starts.run_id, starts.started_at, count(*) AS in_flight
    FROM (SELECT DISTINCT run_id, started_at FROM flights) AS starts
    JOIN flights ON flights.run_id = starts.run_id
                AND flights.started_at <= starts.started_at AND starts.started_at < flights.ended_at
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY starts.run_id ORDER BY in_flight DESC, starts.started_at) = 1
)
SELECT run_id,
       count(*) AS requests,
       in_flight AS peak_in_flight,
       levels.started_at AS peak_at,
       1000 * sum(latency_ms) / (epoch_us(max(ended_at)) - epoch_us(min(flights.started_at))) AS avg_in_flight
FROM flights JOIN levels USING (run_id)
GROUP BY ALL
