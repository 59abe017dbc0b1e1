-- uses: snapshot_arrivals
SELECT agency, archive_date, trip_id, stop_sequence,
       coalesce(i.actual_arrival_time, s.actual_arrival_time) AS actual_arrival_time,
       CASE WHEN s.actual_arrival_time IS NULL THEN 'inserted'
            WHEN s.actual_arrival_time <> i.actual_arrival_time THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT DISTINCT * FROM arrivals) s
FULL JOIN snapshot_arrivals i USING (agency, archive_date, trip_id, stop_sequence)
