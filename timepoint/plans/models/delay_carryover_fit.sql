-- uses: trip_run_summary
SELECT agency, route_id, count(*) AS runs,
       if(min(first_delay) < max(first_delay), regr_slope(last_delay, first_delay), NULL) AS slope,
       if(min(first_delay) < max(first_delay), regr_intercept(last_delay, first_delay), NULL)
           AS intercept,
       if(min(first_delay) < max(first_delay) AND min(last_delay) < max(last_delay),
          pow(corr(last_delay, first_delay), 2), NULL) AS r_squared
FROM trip_run_summary
WHERE route_id IS NOT NULL AND visits >= 2
GROUP BY agency, route_id
