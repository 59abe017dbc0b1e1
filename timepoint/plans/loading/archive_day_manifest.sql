WITH files AS MATERIALIZED (
    SELECT regexp_extract(file_path, '/zip/([0-9]{4}年[0-9]{2}月[0-9]{2}日)\.tar\.gz$', 1) AS day_label,
           length(hex(file_bytes)) // 2 AS bytes
    FROM feed_archives
), days AS (
    SELECT try_strptime(day_label, '%Y年%m月%d日')::DATE AS archive_date, day_label,
           count(*) AS archives, sum(bytes)::BIGINT AS total_bytes
    FROM files
    GROUP BY day_label
)
SELECT *, archive_date NOT IN (SELECT archive_date FROM arrivals) AS pending
FROM days
WHERE archive_date IS NOT NULL
