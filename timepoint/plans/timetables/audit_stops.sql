SELECT s.*, v.variants
FROM stops s
JOIN (
    SELECT agency, stop_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (start_date) FROM stops)
    GROUP BY ALL
) v USING (agency, stop_id)
WHERE v.variants > 1
