SELECT agency, start_date, trip_id, stop_id AS o_id, lead(stop_id) OVER trip AS d_id,
       (lead(arrival_time) OVER trip - departure_time)::BIGINT AS section_time
FROM stop_times
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
WINDOW trip AS (PARTITION BY agency, start_date, trip_id
                ORDER BY stop_sequence, arrival_time NULLS FIRST, departure_time NULLS FIRST,
                         stop_id NULLS FIRST)
QUALIFY lead(stop_sequence) OVER trip IS NOT NULL
