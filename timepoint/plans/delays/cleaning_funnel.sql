-- uses: stop_delays
WITH judged AS (
    SELECT agency,
           CASE WHEN delay IS NULL THEN 1
                WHEN stop_sequence = max(stop_sequence) FILTER (delay IS NOT NULL)
                                     OVER (PARTITION BY agency, trip_id) THEN 2
                WHEN stop_sequence = 0 THEN 3
                WHEN delay < -3600 THEN 4
                WHEN delay > 3600 THEN 5
                ELSE 0 END AS step
    FROM stop_delays
)
SELECT agency, count(*) AS rows_before,
       count(*) FILTER (step = 1) AS null_delay, count(*) FILTER (step = 2) AS terminal_stop,
       count(*) FILTER (step = 3) AS origin_stop, count(*) FILTER (step = 4) AS too_early,
       count(*) FILTER (step = 5) AS too_late, count(*) FILTER (step = 0) AS rows_after
FROM judged
GROUP BY agency
