WITH periods AS (
    SELECT *, lead(start_date, 1, DATE '2024-03-28') OVER (PARTITION BY agency ORDER BY start_date)
              AS end_date
    FROM (SELECT DISTINCT agency, start_date FROM stop_times WHERE start_date < DATE '2024-03-28')
)
SELECT p.agency, p.start_date, p.end_date,
       count(a.agency) AS arrival_rows, count(DISTINCT a.archive_date) AS observed_days
FROM periods p
LEFT JOIN arrivals a
  ON a.agency = p.agency AND a.archive_date >= p.start_date AND a.archive_date < p.end_date
GROUP BY ALL
