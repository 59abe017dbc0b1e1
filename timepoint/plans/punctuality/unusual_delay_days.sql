-- uses: clean_delays
WITH days AS (
    SELECT agency, archive_date, quantile_disc(delay, 0.5) AS day_median FROM clean_delays GROUP BY ALL
), usual AS (
    SELECT agency, quantile_disc(day_median, 0.5) AS usual_median FROM days GROUP BY ALL
), spreads AS (
    SELECT agency, usual_median,
           greatest(quantile_disc(abs(day_median - usual_median), 0.5), 1) AS spread
    FROM days JOIN usual USING (agency) GROUP BY agency, usual_median
)
SELECT * FROM days JOIN spreads USING (agency) WHERE abs(day_median - usual_median) > 4 * spread
