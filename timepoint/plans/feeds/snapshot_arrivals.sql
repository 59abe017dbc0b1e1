-- uses: prediction_log
SELECT agency, archive_date, trip_id, stop_sequence,
       last(predicted_time ORDER BY snapshot_no, stop_pos) AS actual_arrival_time
FROM prediction_log
GROUP BY ALL
