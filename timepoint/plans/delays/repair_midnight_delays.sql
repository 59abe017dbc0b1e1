-- uses: stop_delays
SELECT d.* REPLACE (d.arrival_time + INTERVAL 1 DAY AS arrival_time, d.delay - 86400 AS delay),
       d.delay AS raw_delay
FROM stop_delays d
WHERE d.arrival_time::DATE = d.archive_date AND d.delay BETWEEN 82800 AND 90000
