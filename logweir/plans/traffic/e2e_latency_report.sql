-- uses: source_latencies
SELECT * FROM source_latencies
