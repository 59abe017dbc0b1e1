-- uses: clean_delays
SELECT agency, isodow(archive_date)::INT AS weekday_no,
       date_diff('hour', archive_date::TIMESTAMP, arrival_time)::INT AS service_hour,
       count(*) AS visits, avg(delay) AS mean_delay, avg((delay > 300)::INT) AS late_share
FROM clean_delays
GROUP BY ALL
