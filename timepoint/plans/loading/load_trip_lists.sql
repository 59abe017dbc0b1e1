-- uses: timetable_lines
SELECT agency, start_date,
       fields[list_position(header, 'trip_id')] AS trip_id,
       fields[list_position(header, 'route_id')] AS route_id,
       TRY_CAST(regexp_extract(fields[list_position(header, 'direction_id')],
                               '^ *([0-9]{1,9}) *$', 1) AS INT) AS direction_id,
       fields[list_position(header, 'service_id')] AS service_id,
       fields[list_position(header, 'block_id')] AS block_id
FROM timetable_lines
WHERE file_name = 'trips.txt' AND list_contains(header, 'trip_id')
