-- uses: dated_arrivals
WITH joined AS (
    SELECT a.agency, a.archive_date, a.trip_id, a.stop_sequence, s.stop_id,
           a.archive_date::TIMESTAMP + to_seconds(s.arrival_time) AS arrival_time,
           a.actual_arrival_time, a.start_date, s.agency IS NOT NULL AS matched
    FROM dated_arrivals a
    LEFT JOIN stop_times s
      ON s.agency = a.agency AND s.start_date = a.start_date
     AND s.trip_id = a.trip_id AND s.stop_sequence = a.stop_sequence
    WHERE a.start_date IS NOT NULL
)
SELECT * EXCLUDE (start_date, matched),
       date_diff('second', arrival_time, actual_arrival_time) AS delay, start_date, matched
FROM joined
