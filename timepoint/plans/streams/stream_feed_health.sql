-- uses: snapshot_entities
SELECT f.agency, date_trunc('hour', polled_at) AS window_start,
       count(DISTINCT file_path) AS files,
       count(*) FILTER (NOT readable) AS unreadable_files,
       count(DISTINCT file_path) FILTER (received_at > polled_at + INTERVAL 300 SECOND) AS late_files,
       count(verdict) AS entities,
       count(*) FILTER (verdict = 'no_trip_id') AS no_trip_id
FROM snapshot_files f LEFT JOIN snapshot_entities USING (file_path)
GROUP BY ALL
