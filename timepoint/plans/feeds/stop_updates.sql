-- uses: judged_entities
WITH listed AS (
    SELECT * EXCLUDE (update_list), (generate_subscripts(update_list, 1) - 1)::INT AS stop_pos,
           unnest(update_list) AS item
    FROM judged_entities
)
SELECT * EXCLUDE (item),
       TRY_CAST(json_extract_string(item, '$.stopSequence') AS INT) AS stop_sequence,
       json_extract_string(item, '$.arrival.time') AS time_text,
       TIMESTAMP '1970-01-01 09:00:00'
           + to_seconds(TRY_CAST(regexp_extract(time_text, '^[0-9]{1,10}$') AS BIGINT))
           AS predicted_time,
       stop_sequence IS NOT NULL AND predicted_time IS NOT NULL AS usable
FROM listed
