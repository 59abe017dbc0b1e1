-- uses: timetable_lines
WITH named AS (
    SELECT agency, start_date,
           fields[list_position(header, 'trip_id')] AS trip_id,
           fields[list_position(header, 'stop_sequence')] AS sequence,
           fields[list_position(header, 'stop_id')] AS stop_id,
           fields[list_position(header, 'stop_headsign')] AS stop_headsign,
           [if(regexp_full_match(t, ' *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *'),
               TRY_CAST(string_split(t, ':') AS INT[]), NULL)
            FOR t IN [fields[list_position(header, 'arrival_time')],
                      fields[list_position(header, 'departure_time')]]] AS clocks
    FROM timetable_lines
    WHERE file_name = 'stop_times.txt'
      AND list_has_all(header, ['trip_id', 'arrival_time', 'departure_time', 'stop_id', 'stop_sequence'])
)
SELECT agency, start_date, trip_id,
       TRY_CAST(regexp_extract(sequence, '^ *([0-9]{1,9}) *$', 1) AS INT) AS stop_sequence,
       stop_id,
       clocks[1][1] * 3600 + clocks[1][2] * 60 + clocks[1][3] AS arrival_time,
       clocks[2][1] * 3600 + clocks[2][2] * 60 + clocks[2][3] AS departure_time,
       stop_headsign
FROM named
