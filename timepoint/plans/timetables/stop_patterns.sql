WITH patterns AS (
    SELECT agency, start_date, trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stop_ids
    FROM (SELECT DISTINCT agency, start_date, trip_id, stop_sequence, stop_id FROM stop_times)
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
)
SELECT agency, start_date, min(trip_id) AS first_trip_id, stop_ids, count(*) AS trip_count
FROM patterns
GROUP BY ALL
