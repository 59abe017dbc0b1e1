-- uses: stop_updates
SELECT file_path, entity_pos, stop_pos, agency, archive_date, snapshot_no, trip_id, stop_sequence,
       polled_at, predicted_time
FROM stop_updates
WHERE verdict = 'accepted' AND usable
