-- uses: trip_run_summary
WITH duties AS (
    SELECT agency, archive_date, trip_id, block_id,
           lag(trip_id) OVER duty AS previous_trip_id,
           date_diff('second', lag(last_time) OVER duty, first_time) AS layover,
           lag(last_delay) OVER duty AS incoming_delay,
           first_delay,
           coalesce(incoming_delay > 0 AND incoming_delay > layover AND first_delay > 60, false)
               AS knock_on,
           row_number() OVER duty AS turn
    FROM trip_run_summary
    WHERE block_id IS NOT NULL
    WINDOW duty AS (PARTITION BY agency, archive_date, block_id ORDER BY first_time, trip_id)
)
SELECT d.* EXCLUDE (turn),
       (SELECT arg_max(e.trip_id, e.turn) FROM duties e
        WHERE e.agency = d.agency AND e.archive_date = d.archive_date AND e.block_id = d.block_id
          AND e.turn < d.turn AND NOT e.knock_on AND d.knock_on) AS origin_trip_id
FROM duties d
WHERE turn > 1
