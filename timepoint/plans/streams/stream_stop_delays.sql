-- uses: snapshot_arrivals
WITH dated AS (
    SELECT a.*, e.start_date
    FROM snapshot_arrivals a
    ASOF JOIN (SELECT DISTINCT agency, start_date FROM stop_times) e
      ON a.agency = e.agency AND a.archive_date >= e.start_date
)
SELECT agency, archive_date, trip_id, stop_sequence, stop_id,
       archive_date::TIMESTAMP + to_seconds(s.arrival_time) AS arrival_time, actual_arrival_time,
       date_diff('second', archive_date::TIMESTAMP, actual_arrival_time) - s.arrival_time AS delay
FROM dated LEFT JOIN stop_times s USING (agency, start_date, trip_id, stop_sequence)
