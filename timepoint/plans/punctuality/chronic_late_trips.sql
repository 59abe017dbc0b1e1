-- uses: visit_facts
WITH runs AS (
    SELECT agency, trip_id, archive_date, avg(delay) > 300 AS late, sum(delay) AS total, count(*) AS n
    FROM visit_facts GROUP BY agency, trip_id, archive_date
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY agency, trip_id ORDER BY archive_date)
            - row_number() OVER (PARTITION BY agency, trip_id, late ORDER BY archive_date) AS island
    FROM runs
)
SELECT agency, trip_id, min(archive_date) AS first_date, max(archive_date) AS last_date,
       count(*) AS runs, sum(total) / sum(n) AS mean_delay
FROM islands
WHERE late
GROUP BY agency, trip_id, island
HAVING count(*) >= 3
