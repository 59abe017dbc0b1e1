-- uses: clean_delays, stop_directory
SELECT floor(stop_lat * 100)::INT AS lat_cell, floor(stop_lon * 100)::INT AS lon_cell,
       count(*) AS visits, count(DISTINCT [agency, stop_id]) AS stop_count,
       count(DISTINCT agency) AS agency_count,
       avg(delay) AS mean_delay, avg((delay > 300)::INT) AS late_share
FROM clean_delays JOIN stop_directory USING (agency, stop_id)
WHERE stop_lat IS NOT NULL
GROUP BY ALL
