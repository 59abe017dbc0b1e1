-- uses: visit_facts, stop_directory
WITH calls AS (
    SELECT agency, archive_date, trip_id, coalesce(station_id, stop_id) AS station_id,
           min(stop_sequence) AS called
    FROM visit_facts LEFT JOIN stop_directory USING (agency, stop_id)
    GROUP BY 1, 2, 3, 4
)
SELECT agency, station_id, count(*) FILTER (stop_sequence = called) AS runs,
       avg(delay) FILTER (stop_sequence < called) AS mean_before,
       avg(delay) FILTER (stop_sequence = called) AS mean_at,
       avg(delay) FILTER (stop_sequence > called) AS mean_after
FROM calls JOIN visit_facts USING (agency, archive_date, trip_id)
GROUP BY ALL
