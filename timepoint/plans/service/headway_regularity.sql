-- uses: route_delays
WITH spaced AS (
    SELECT agency, route_id, stop_id,
           date_diff('second', lag(actual_arrival_time) OVER (passing ORDER BY actual_arrival_time),
                     actual_arrival_time) AS actual,
           date_diff('second', lag(arrival_time) OVER (passing ORDER BY arrival_time),
                     arrival_time) AS scheduled
    FROM route_delays
    WHERE route_id IS NOT NULL
    WINDOW passing AS (PARTITION BY agency, route_id, direction_id, stop_id, archive_date)
)
SELECT agency, route_id, stop_id, count(actual) AS gaps, count(*) FILTER (actual <= 120) AS bunched,
       sum(actual * actual) / nullif(2 * sum(actual), 0) AS actual_wait,
       sum(scheduled * scheduled) / nullif(2 * sum(scheduled), 0) AS scheduled_wait
FROM spaced
GROUP BY agency, route_id, stop_id
HAVING gaps > 0
