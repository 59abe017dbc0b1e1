-- uses: clean_delays, stop_directory
SELECT agency, stop_id, stop_name, count(*) AS visits, avg(delay) AS mean_delay,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.85) AS p85,
       quantile_disc(delay, 0.95) AS p95
FROM clean_delays LEFT JOIN stop_directory USING (agency, stop_id)
WHERE stop_id IS NOT NULL
GROUP BY ALL
