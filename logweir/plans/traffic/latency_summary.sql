-- uses: source_latencies
SELECT * EXCLUDE (p50_ms, p95_ms, p99_ms) FROM source_latencies
