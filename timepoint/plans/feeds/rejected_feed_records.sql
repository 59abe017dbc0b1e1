-- uses: stop_updates
SELECT agency, archive_date, file_path, NULL::INT AS entity_pos, NULL::INT AS stop_pos,
       if(file_text = '', 'empty_file', 'unreadable_file') AS reason
FROM snapshot_files WHERE NOT readable
UNION ALL
SELECT agency, archive_date, file_path, entity_pos, NULL, fault
FROM judged_entities WHERE fault = 'no_trip_id'
UNION ALL
SELECT agency, archive_date, file_path, entity_pos, stop_pos,
       CASE WHEN stop_sequence IS NULL THEN 'no_stop_sequence'
            WHEN time_text IS NULL THEN 'no_arrival_time'
            ELSE 'bad_arrival_time' END
FROM stop_updates WHERE fault IS NULL AND NOT usable
