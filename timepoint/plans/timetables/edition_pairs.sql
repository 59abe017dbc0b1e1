-- Each edition but an agency's first, with the one just before it.
SELECT *, lag(start_date) OVER (PARTITION BY agency ORDER BY start_date) AS previous_start_date
FROM (SELECT DISTINCT agency, start_date FROM stop_times)
QUALIFY previous_start_date IS NOT NULL
