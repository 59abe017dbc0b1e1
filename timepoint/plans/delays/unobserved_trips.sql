-- uses: dated_arrivals
SELECT d.agency, d.archive_date, t.trip_id, min(t.route_id) AS route_id
FROM (SELECT DISTINCT agency, archive_date, start_date FROM dated_arrivals) d
JOIN trips t USING (agency, start_date)
JOIN service_days c ON c.service_id = t.service_id AND c.service_date = d.archive_date
WHERE t.trip_id IS NOT NULL
  AND NOT EXISTS (FROM arrivals a WHERE a.agency = d.agency AND a.archive_date = d.archive_date
                                    AND a.trip_id = t.trip_id)
GROUP BY ALL
