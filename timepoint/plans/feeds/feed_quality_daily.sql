-- uses: snapshot_index, snapshot_entities
SELECT f.agency, f.archive_date,
       count(DISTINCT file_path) AS files,
       count(*) FILTER (NOT readable) AS unreadable_files,
       count(*) FILTER (f.entities = 0) AS empty_files,
       count(verdict) AS entities,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'no_trip_update') AS no_trip_update,
       count(*) FILTER (verdict = 'not_scheduled') AS not_scheduled,
       count(*) FILTER (verdict = 'no_trip_id') AS no_trip_id,
       count(*) FILTER (verdict = 'repeated') AS repeated,
       count(*) FILTER (verdict = 'after_gap') AS after_gap
FROM snapshot_index f LEFT JOIN snapshot_entities USING (file_path)
GROUP BY ALL
