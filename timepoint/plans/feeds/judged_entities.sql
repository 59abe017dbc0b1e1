-- uses: snapshot_files
WITH entities AS (
    SELECT file_path, (generate_subscripts(entity_list, 1) - 1)::INT AS entity_pos,
           agency, archive_date, snapshot_no, polled_at, unnest(entity_list) AS entity
    FROM snapshot_files
), checked AS (
    SELECT * EXCLUDE (entity),
           json_extract_string(entity, '$.tripUpdate.trip.tripId') AS trip_id,
           json_extract(entity, '$.tripUpdate.stopTimeUpdate[*]') AS update_list,
           CASE WHEN json_extract_string(entity, '$.tripUpdate') IS NULL THEN 'no_trip_update'
                WHEN json_extract_string(entity, '$.tripUpdate.trip.scheduleRelationship')
                     <> 'SCHEDULED' THEN 'not_scheduled'
                WHEN trip_id IS NULL THEN 'no_trip_id' END AS fault
    FROM entities
)
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN entity_pos > min(entity_pos) OVER (PARTITION BY file_path, trip_id, fault)
                THEN 'repeated'
            WHEN count(DISTINCT snapshot_no) OVER trip <= snapshot_no - min(snapshot_no) OVER trip
                THEN 'after_gap'
            ELSE 'accepted' END AS verdict
FROM checked
WINDOW trip AS (PARTITION BY agency, archive_date, trip_id, fault ORDER BY snapshot_no)
