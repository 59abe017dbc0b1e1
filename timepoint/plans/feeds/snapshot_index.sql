-- uses: snapshot_files
SELECT file_path, agency, feed, archive_date, readable, snapshot_no, len(entity_list)::INT AS entities
FROM snapshot_files
