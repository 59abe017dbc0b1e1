SELECT agency, archive_date, trip_id, stop_sequence, actual_arrival_time, count(*) AS copies
FROM arrivals
GROUP BY ALL
