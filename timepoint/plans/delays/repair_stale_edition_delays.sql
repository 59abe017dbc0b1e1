-- uses: dated_arrivals, stale_edition_days
WITH followed AS (
    SELECT a.* REPLACE (if(d.stale, d.previous_start_date, a.start_date) AS start_date),
           coalesce(d.stale, false) AS repaired
    FROM dated_arrivals a
    LEFT JOIN stale_edition_days d ON d.agency = a.agency AND d.archive_date = a.archive_date
    WHERE a.start_date IS NOT NULL
)
SELECT a.agency, a.archive_date, a.trip_id, a.stop_sequence, s.stop_id,
       a.archive_date::TIMESTAMP + to_seconds(s.arrival_time) AS arrival_time, a.actual_arrival_time,
       date_diff('second', a.archive_date::TIMESTAMP, a.actual_arrival_time) - s.arrival_time AS delay,
       a.start_date, a.repaired
FROM followed a
LEFT JOIN stop_times s
  ON s.agency = a.agency AND s.start_date = a.start_date
 AND s.trip_id = a.trip_id AND s.stop_sequence = a.stop_sequence
