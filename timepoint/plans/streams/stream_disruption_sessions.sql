-- uses: route_delays
WITH events AS (
    SELECT *, actual_arrival_time > lag(actual_arrival_time) OVER (
        PARTITION BY agency, route_id ORDER BY actual_arrival_time) + INTERVAL 1800 SECOND AS opens
    FROM route_delays WHERE route_id IS NOT NULL AND delay > 300
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agency, route_id ORDER BY actual_arrival_time)
              AS episode
    FROM events
)
SELECT agency, route_id, min(actual_arrival_time) AS started_at, max(actual_arrival_time) AS ended_at,
       count(*) AS late_visits, max(delay) AS max_delay
FROM numbered
GROUP BY agency, route_id, episode
