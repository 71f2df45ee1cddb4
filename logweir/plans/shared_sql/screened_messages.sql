-- Each message decoded, with its poison reason, its broken limits and its verdict.
-- uses: distinct_messages
WITH typed AS (
    -- DuckDB accepts trailing commas, NaN and Infinity, so they are looked for outside strings.
    SELECT *,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN json_type(body) END AS shape
    FROM distinct_messages
), members AS (
    SELECT *,
           CASE WHEN shape = 'OBJECT' THEN body END AS document,
           list_reverse(json_keys(document)) AS names,
           list_reverse(json_type(document, '$.*')) AS kinds,
           list_reverse(json_extract_string(document, '$.*')) AS texts
    FROM typed
), chosen AS (
    SELECT *,
           coalesce(list_position(names, 'id'), list_position(names, 'Id')) AS id_at,
           coalesce(list_position(names, 'source'), list_position(names, 'Source')) AS source_at,
           coalesce(list_position(names, 'level'), list_position(names, 'Level')) AS level_at,
           coalesce(list_position(names, 'message'), list_position(names, 'Message')) AS message_at,
           coalesce(list_position(names, 'partitionKey'), list_position(names, 'PartitionKey')) AS key_at,
           coalesce(list_position(names, 'timestamp'), list_position(names, 'Timestamp')) AS time_at
    FROM members
), decoded AS (
    SELECT *,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[\t-\r\x{85}\p{Z}]*') THEN 'blank_body'
                WHEN shape IS NULL THEN 'malformed_json'
                WHEN shape <> 'OBJECT' THEN 'not_object'
                WHEN kinds[id_at] = 'NULL' OR regexp_full_match(texts[id_at], '[\t-\r\x{85}\p{Z}]*') THEN 'blank_id'
                WHEN list_has_any(
                    [kinds[id_at], kinds[source_at], kinds[level_at], kinds[message_at], kinds[key_at]],
                    ['BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'ARRAY', 'OBJECT']) THEN 'wrong_type'
           END AS poison_reason,
           CASE WHEN id_at IS NOT NULL THEN texts[id_at]
                ELSE concat_ws('_', coalesce(broker_key, 'none'), sequence_number, broker_offset) END AS event_id,
           CASE WHEN id_at IS NOT NULL THEN 'body' ELSE 'broker' END AS id_origin,
           coalesce(texts[source_at], 'Unknown') AS source,
           coalesce(texts[level_at], 'INFO') AS level,
           coalesce(texts[message_at], '') AS message,
           CASE WHEN key_at IS NOT NULL THEN texts[key_at] ELSE broker_key END AS partition_key,
           regexp_extract(
               regexp_replace(texts[time_at], '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)$', '\3-\1-\2 \4'),
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
               ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS parts
    FROM chosen
), timed AS (
    SELECT *,
           coalesce(try_cast(parts.hours AS INT) * 60 + try_cast(parts.minutes AS INT), 0) AS zone_minutes,
           CASE WHEN parts.day >= '0001' AND parts.clock < '24' AND zone_minutes <= 14 * 60 THEN timezone('UTC',
               try_cast(trim(parts.day || ' ' || parts.clock) AS TIMESTAMP)
               + to_microseconds(rpad(parts.fraction, 6, '0')::BIGINT)
               - to_minutes(zone_minutes * if(parts.sign = '-', -1, 1))) END AS parsed_ts,
           list_filter(
               list_transform(
                   [('event_id', event_id, 256), ('source', source, 100),
                    ('level', level, 50), ('partition_key', partition_key, 100)],
                   lambda field: {
                       'name': field[1],
                       'units': length(regexp_replace(field[2], '[\x{10000}-\x{10FFFF}]', '..', 'g')),
                       'most': field[3]}),
               lambda field: field.units > field.most) AS broken
    FROM decoded
)
SELECT partition_id, sequence_number, enqueued_at, body, correlation_id, deliveries, poison_reason,
       event_id, lower(rtrim(event_id, ' ')) AS id_key, id_origin, source, level, message, partition_key, broken,
       coalesce(parsed_ts, TIMESTAMPTZ '2026-02-13 12:00:00+00') AS event_ts,
       CASE WHEN parsed_ts IS NOT NULL THEN 'parsed'
            WHEN time_at IS NULL THEN 'missing'
            ELSE 'invalid' END AS time_origin,
       CASE WHEN poison_reason IS NOT NULL THEN 'poison'
            WHEN len(broken) > 0 THEN 'rejected'
            ELSE 'storable' END AS verdict
FROM timed
