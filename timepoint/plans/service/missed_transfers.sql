-- uses: route_delays, stop_directory
WITH calls AS (
    SELECT v.*, coalesce(station_id, stop_id) AS station_id,
           stop_sequence > min(stop_sequence) OVER run AS arrives,
           stop_sequence < max(stop_sequence) OVER run AS goes_on
    FROM route_delays v LEFT JOIN stop_directory USING (agency, stop_id)
    WHERE route_id IS NOT NULL
    WINDOW run AS (PARTITION BY agency, archive_date, trip_id)
), connected AS (
    SELECT agency, station_id, f.route_id AS from_route, c.route_id AS to_route,
           c.actual_arrival_time < f.actual_arrival_time + INTERVAL 120 SECOND AS broken
    FROM calls f JOIN calls c USING (agency, archive_date, station_id)
    WHERE f.arrives AND c.goes_on AND c.route_id <> f.route_id
      AND date_diff('second', f.arrival_time, c.arrival_time) BETWEEN 120 AND 1800
    QUALIFY row_number() OVER (PARTITION BY agency, archive_date, f.trip_id, f.stop_sequence
                               ORDER BY c.arrival_time, c.trip_id, c.stop_sequence) = 1
)
SELECT agency, station_id, from_route, to_route,
       count(*) AS connections, count(*) FILTER (broken) AS missed
FROM connected
GROUP BY ALL
