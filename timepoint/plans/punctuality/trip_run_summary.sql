-- uses: route_delays
SELECT agency, archive_date, trip_id, route_id, block_id, count(*) AS visits,
       first(arrival_time ORDER BY stop_sequence) AS first_time,
       last(arrival_time ORDER BY stop_sequence) AS last_time,
       first(delay ORDER BY stop_sequence) AS first_delay,
       last(delay ORDER BY stop_sequence) AS last_delay,
       max(delay) AS max_delay,
       first(stop_id ORDER BY delay DESC, stop_sequence) AS worst_stop_id,
       avg(delay) AS mean_delay
FROM route_delays
GROUP BY ALL
