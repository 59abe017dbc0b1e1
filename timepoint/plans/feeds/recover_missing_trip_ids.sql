-- uses: stop_updates
WITH sightings AS (
    SELECT u.*, (SELECT max(start_date) FROM stop_times s
                 WHERE s.agency = u.agency AND s.start_date <= u.archive_date) AS start_date,
           date_diff('second', archive_date::TIMESTAMP, predicted_time) AS seconds
    FROM stop_updates u
    WHERE verdict = 'no_trip_id' AND usable
    QUALIFY row_number() OVER (PARTITION BY file_path, entity_pos ORDER BY stop_pos) = 1
)
SELECT file_path, entity_pos, u.agency, archive_date, u.stop_sequence, s.trip_id,
       u.seconds - s.arrival_time AS offset_seconds
FROM sightings u
LEFT JOIN stop_times s
  ON s.agency = u.agency AND s.start_date = u.start_date AND s.stop_sequence = u.stop_sequence
 AND s.trip_id IS NOT NULL AND abs(u.seconds - s.arrival_time) <= 900
QUALIFY row_number() OVER (PARTITION BY file_path, entity_pos
                           ORDER BY abs(offset_seconds), offset_seconds DESC, s.trip_id) = 1
