-- uses: section_delays_by_sequence, stop_directory
SELECT h.agency, coalesce(o.station_id, o_id) AS from_station, coalesce(d.station_id, d_id) AS to_station,
       count(*) AS hops, quantile_disc(observed_seconds, 0.5) AS median_seconds
FROM section_delays_by_sequence h
LEFT JOIN stop_directory o ON o.agency = h.agency AND o.stop_id = h.o_id
LEFT JOIN stop_directory d ON d.agency = h.agency AND d.stop_id = h.d_id
WHERE observed_seconds >= 0 AND from_station <> to_station
GROUP BY ALL
