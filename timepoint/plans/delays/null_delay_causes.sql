-- uses: dated_arrivals
WITH judged AS (
    SELECT a.agency, a.archive_date, a.trip_id,
           CASE WHEN a.start_date IS NULL THEN 'no_edition'
                WHEN t.sequences IS NULL THEN 'unknown_trip'
                WHEN NOT list_contains(t.sequences, a.stop_sequence) THEN 'unknown_sequence'
                WHEN NOT list_contains(t.timed, a.stop_sequence) THEN 'blank_time' END AS cause
    FROM dated_arrivals a
    LEFT JOIN (
        SELECT agency, start_date, trip_id, list(stop_sequence) AS sequences,
               list(if(arrival_time IS NULL, NULL, stop_sequence)) AS timed
        FROM stop_times GROUP BY ALL
    ) t USING (agency, start_date, trip_id)
)
SELECT agency, archive_date, cause, count(*) AS arrival_rows, count(DISTINCT trip_id) AS trip_count
FROM judged
WHERE cause IS NOT NULL
GROUP BY ALL
