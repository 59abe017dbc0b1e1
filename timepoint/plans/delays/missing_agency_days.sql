WITH days AS (
    SELECT unnest(generate_series(min(archive_date), max(archive_date), INTERVAL 1 DAY))::DATE
           AS archive_date
    FROM arrivals
), counted AS (
    SELECT archive_date, count(DISTINCT agency) AS agencies_loaded
    FROM days LEFT JOIN arrivals USING (archive_date)
    GROUP BY ALL
), expected AS (
    SELECT unnest((SELECT list(DISTINCT agency) FROM arrivals)) AS agency, * FROM counted
)
SELECT agency, archive_date, agencies_loaded, agencies_loaded > 0 AS half_loaded
FROM expected ANTI JOIN arrivals USING (agency, archive_date)
