-- The arrivals before the cut-off, each with the edition in force, or null.
SELECT a.*,
       (SELECT max(s.start_date) FROM (SELECT DISTINCT agency, start_date FROM stop_times) s
        WHERE s.agency = a.agency AND s.start_date <= a.archive_date) AS start_date
FROM arrivals a
WHERE a.archive_date < DATE '2024-03-28'
