-- uses: scheduled_sections
WITH checked AS (
    SELECT t.*, count(*) OVER (PARTITION BY agency, start_date, trip_id, stop_sequence) AS copies,
           EXISTS (FROM stops s WHERE s.agency = t.agency AND s.start_date = t.start_date
                                  AND s.stop_id = t.stop_id) AS listed
    FROM stop_times t
)
SELECT agency, start_date, count(*) AS total_rows,
       count(*) FILTER (trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL) AS missing_id,
       count(*) FILTER (arrival_time IS NULL OR departure_time IS NULL) AS missing_time,
       count(*) FILTER (trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND copies > 1)
           AS repeated_key,
       count(*) FILTER (departure_time < arrival_time) AS leaves_early,
       count(*) FILTER (stop_id IS NOT NULL AND NOT listed) AS unknown_stop,
       (SELECT count(*) FROM scheduled_sections s
        WHERE s.agency = c.agency AND s.start_date = c.start_date AND s.section_time < 0)
           AS backward_sections
FROM checked c
GROUP BY agency, start_date
