-- uses: route_delays
SELECT ['direction', 'route', 'agency', 'total'][1 + bit_count(grouping(agency, route_id, direction_id))]
           AS grain,
       agency, route_id, direction_id, count(*) AS visits, count(DISTINCT run) AS runs,
       avg(delay) AS mean_delay, avg((delay BETWEEN -60 AND 300)::INT) AS on_time_share
FROM (SELECT *, [agency, archive_date::TEXT, trip_id] AS run FROM route_delays)
GROUP BY ROLLUP (agency, route_id, direction_id)
HAVING count(*) > 0
