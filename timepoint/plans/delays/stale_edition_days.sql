WITH editions AS (
    SELECT *, lag(start_date) OVER (PARTITION BY agency ORDER BY start_date) AS previous_start_date
    FROM (SELECT DISTINCT agency, start_date FROM stop_times)
), checked AS (
    SELECT a.agency, a.archive_date, e.start_date, e.previous_start_date,
           EXISTS (FROM stop_times s WHERE s.agency = a.agency AND s.start_date = e.start_date
                   AND s.trip_id = a.trip_id AND s.stop_sequence = a.stop_sequence) AS in_current,
           EXISTS (FROM stop_times s WHERE s.agency = a.agency AND s.start_date = e.previous_start_date
                   AND s.trip_id = a.trip_id AND s.stop_sequence = a.stop_sequence) AS in_previous
    FROM (SELECT DISTINCT * FROM arrivals) a
    ASOF JOIN editions e ON a.agency = e.agency AND a.archive_date >= e.start_date
)
SELECT agency, archive_date, start_date, previous_start_date, count(*) AS observed,
       count(*) FILTER (NOT in_current) AS unmatched_current,
       count(*) FILTER (NOT in_previous) AS unmatched_previous,
       unmatched_previous < unmatched_current AS stale
FROM checked
WHERE previous_start_date IS NOT NULL
GROUP BY agency, archive_date, start_date, previous_start_date
