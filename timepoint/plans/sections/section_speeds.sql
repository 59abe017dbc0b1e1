-- uses: section_delays_by_sequence, stop_directory
WITH sections AS (
    SELECT agency, o_id, d_id, count(*) AS hops, avg(observed_seconds) AS mean_seconds
    FROM section_delays_by_sequence WHERE observed_seconds > 0 GROUP BY ALL
)
SELECT s.agency, o_id, d_id, hops,
       2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(d.stop_lat - o.stop_lat) / 2), 2)
           + cos(radians(o.stop_lat)) * cos(radians(d.stop_lat))
             * pow(sin(radians(d.stop_lon - o.stop_lon) / 2), 2)))) AS metres,
       mean_seconds, metres * 3.6 / mean_seconds AS speed_kmh
FROM sections s
JOIN stop_directory o ON o.agency = s.agency AND o.stop_id = o_id AND o.stop_lat IS NOT NULL
JOIN stop_directory d ON d.agency = s.agency AND d.stop_id = d_id AND d.stop_lat IS NOT NULL
