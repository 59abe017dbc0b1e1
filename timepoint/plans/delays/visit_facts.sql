-- uses: matched_arrivals
SELECT * EXCLUDE (matched)
FROM matched_arrivals
WHERE stop_id IS NOT NULL AND delay BETWEEN -3600 AND 3600
QUALIFY row_number() OVER (PARTITION BY agency, archive_date, trip_id, stop_sequence
                           ORDER BY arrival_time, stop_id) = 1
