-- uses: prediction_log
WITH dated AS (
    SELECT p.*, e.start_date
    FROM prediction_log p
    ASOF JOIN (SELECT DISTINCT agency, start_date FROM stop_times) e
      ON p.agency = e.agency AND p.archive_date >= e.start_date
), scheduled AS (
    SELECT agency, start_date, trip_id, stop_sequence, min(arrival_time) AS due
    FROM stop_times GROUP BY ALL
)
SELECT agency, archive_date, trip_id, stop_sequence, polled_at,
       date_diff('second', archive_date::TIMESTAMP, predicted_time) - due AS predicted_delay
FROM dated JOIN scheduled USING (agency, start_date, trip_id, stop_sequence)
WHERE predicted_delay > 300 AND predicted_delay <= 3600
QUALIFY row_number() OVER (PARTITION BY agency, archive_date, trip_id ORDER BY snapshot_no, stop_pos) = 1
