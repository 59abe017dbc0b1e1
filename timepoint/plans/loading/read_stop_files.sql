-- uses: timetable_lines
WITH parsed AS (
    SELECT *,
           [if(regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(t AS DOUBLE)), TRY_CAST(t AS DOUBLE), NULL)
            FOR t IN [fields[list_position(header, 'stop_lat')],
                      fields[list_position(header, 'stop_lon')]]] AS degrees
    FROM timetable_lines
    WHERE file_name = 'stops.txt' AND list_contains(header, 'stop_id')
)
SELECT agency, start_date,
       fields[list_position(header, 'stop_id')] AS stop_id,
       fields[list_position(header, 'stop_name')] AS stop_name,
       degrees[1] AS stop_lat,
       degrees[2] AS stop_lon,
       TRY_CAST(regexp_extract(fields[list_position(header, 'location_type')],
                               '^ *([0-9]{1,9}) *$', 1) AS INT) AS location_type,
       fields[list_position(header, 'parent_station')] AS parent_station
FROM parsed
