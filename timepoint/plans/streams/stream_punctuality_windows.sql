-- uses: visit_facts
SELECT agency, time_bucket(INTERVAL 15 MINUTE, actual_arrival_time) - to_minutes(back) AS window_start,
       count(*) AS visits, count(*) FILTER (delay > 300) AS late, avg(delay) AS mean_delay
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM visit_facts)
GROUP BY ALL
