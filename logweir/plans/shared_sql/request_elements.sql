-- Each element of each request body, as sent. A body that has none gives no row.
WITH documents AS (
    -- DuckDB accepts trailing commas, NaN and Infinity, so they are looked for outside strings.
    SELECT *,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document,
           list_reverse(json_extract(document, '$.*'))[
               list_position(list_reverse([lower(name) FOR name IN json_keys(document)]), 'events')] AS events,
           CASE WHEN endpoint = 'batch' THEN json_extract(events, '$[*]') ELSE [document] END AS elements
    FROM ingest_requests
), unpacked AS (
    SELECT request_id, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS event_pos
    FROM documents
    WHERE document IS NOT NULL
), members AS (
    SELECT *,
           coalesce(json_type(element), 'NULL') AS shape,
           list_reverse([lower(name) FOR name IN json_keys(element)]) AS names,
           list_reverse(json_type(element, '$.*')) AS kinds,
           list_reverse(json_extract_string(element, '$.*')) AS texts
    FROM unpacked
)
SELECT request_id, event_pos,
       CASE WHEN shape = 'OBJECT' THEN coalesce(texts[list_position(names, 'source')], 'API') END AS source,
       CASE WHEN shape = 'OBJECT' THEN coalesce(texts[list_position(names, 'level')], 'INFO') END AS level,
       CASE WHEN shape = 'OBJECT' THEN coalesce(texts[list_position(names, 'message')], '') END AS message,
       texts[list_position(names, 'partitionkey')] AS partition_key,
       shape NOT IN ('OBJECT', 'NULL')
           OR coalesce(kinds[list_position(names, 'message')], 'VARCHAR') <> 'VARCHAR'
           OR NOT list_has_all(['VARCHAR', 'NULL'], [kinds[list_position(names, name)]
                                                     FOR name IN ['source', 'level', 'partitionkey']]) AS unbindable,
       CASE WHEN shape = 'NULL' THEN 'null_event'
            WHEN regexp_full_match(message, '[\t-\r\x{85}\p{Z}]*') THEN 'blank_message'
            WHEN regexp_full_match(source, '[\t-\r\x{85}\p{Z}]*') THEN 'blank_source' END AS reject_reason
FROM members
