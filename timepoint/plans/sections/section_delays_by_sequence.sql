-- uses: visit_facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY agency, archive_date, trip_id ORDER BY stop_sequence) AS n
    FROM visit_facts
)
SELECT o.agency, o.archive_date, o.trip_id, o.stop_sequence, o.stop_id AS o_id, d.stop_id AS d_id,
       o.actual_arrival_time AS entered_at,
       date_diff('second', o.actual_arrival_time, d.actual_arrival_time) AS observed_seconds,
       date_diff('second', o.arrival_time, d.arrival_time) AS scheduled_seconds,
       d.delay - o.delay AS delay
FROM numbered o
JOIN numbered d
  ON d.agency = o.agency AND d.archive_date = o.archive_date AND d.trip_id = o.trip_id AND d.n = o.n + 1
WHERE NOT EXISTS (
    FROM stop_times s
    WHERE s.agency = o.agency AND s.start_date = o.start_date AND s.trip_id = o.trip_id
      AND s.stop_sequence > o.stop_sequence AND s.stop_sequence < d.stop_sequence)
