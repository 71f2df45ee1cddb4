-- uses: accepted_events
SELECT api_instance, tick_start, place // 500 AS batch_no,
       count(DISTINCT request_id) AS requests,
       count(*) FILTER (NOT oversize) AS success_count,
       count(*) FILTER (oversize) AS failure_count,
       format('Published {} events, {} failed', success_count, failure_count) AS result_text
FROM accepted_events
GROUP BY 1, 2, 3
