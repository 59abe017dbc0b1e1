-- uses: clean_delays
SELECT agency, archive_date, count(*) AS visits,
       count(*) FILTER (delay < -60) AS early, count(*) FILTER (delay > 300) AS late,
       avg((delay BETWEEN -60 AND 300)::INT) AS on_time_share,
       avg(delay) AS mean_delay, max(delay) AS max_delay,
       (SELECT avg(w.delay) FROM clean_delays w
        WHERE w.agency = d.agency AND w.archive_date BETWEEN d.archive_date - 6 AND d.archive_date)
           AS mean_delay_7d
FROM clean_delays d
GROUP BY agency, archive_date
