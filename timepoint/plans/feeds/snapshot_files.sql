-- The trip-update snapshots; a readable one with its number and its entities.
WITH filed AS (
    SELECT *, split_part(file_path, '/', 2) AS agency, split_part(file_path, '/', 3) AS feed,
           try_strptime(split_part(file_path, '/', 4), '%Y年%m月%d日')::DATE AS archive_date,
           if(json_valid(file_text), file_text, 'null')::JSON AS document
    FROM feed_snapshots
    WHERE regexp_full_match(
        file_path, 'data/[^/]+/TripUpdate[^/]*/[0-9]{4}年[0-9]{2}月[0-9]{2}日/[^/.][^/]*\.json')
), parsed AS (
    SELECT *, json_type(document) = 'OBJECT' AS readable FROM filed WHERE archive_date IS NOT NULL
)
SELECT * EXCLUDE (document),
       if(readable, row_number() OVER (PARTITION BY agency, archive_date, readable
                                       ORDER BY file_path) - 1, NULL) AS snapshot_no,
       if(readable, json_extract(document, '$.entity[*]'), NULL) AS entity_list
FROM parsed
