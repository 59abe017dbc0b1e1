-- uses: judged_entities
SELECT file_path, entity_pos, agency, archive_date, snapshot_no, trip_id,
       coalesce(len(update_list), 0)::INT AS updates, verdict
FROM judged_entities
