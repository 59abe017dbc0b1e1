-- uses: route_delays
WITH periods AS (
    SELECT agency, route_id, start_date, count(*) AS visits, avg(delay) AS mean_delay,
           avg((delay > 300)::INT) AS late_share
    FROM route_delays WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT n.*, o.start_date AS previous_start_date, o.visits AS previous_visits,
       o.mean_delay AS previous_mean_delay, o.late_share AS previous_late_share
FROM periods n
ASOF JOIN periods o ON o.agency = n.agency AND o.route_id = n.route_id AND n.start_date > o.start_date
