WITH latest AS (
    SELECT *, stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
              AND NOT (stop_lat = 0 AND stop_lon = 0) AS located
    FROM stops
    WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agency, stop_id
        ORDER BY start_date DESC, stop_name NULLS LAST, stop_lat NULLS LAST, stop_lon NULLS LAST,
                 parent_station NULLS LAST) = 1
)
SELECT agency, stop_id, start_date, stop_name, coalesce(parent_station, stop_id) AS station_id,
       if(located, stop_lat, NULL) AS stop_lat, if(located, stop_lon, NULL) AS stop_lon
FROM latest
