-- uses: prediction_log, snapshot_arrivals
WITH compared AS (
    SELECT agency, date_diff('second', polled_at, predicted_time) AS horizon,
           date_diff('second', actual_arrival_time, predicted_time) AS miss
    FROM prediction_log JOIN snapshot_arrivals USING (agency, archive_date, trip_id, stop_sequence)
    QUALIFY row_number() OVER (PARTITION BY agency, archive_date, trip_id, stop_sequence
                               ORDER BY snapshot_no DESC, stop_pos DESC) > 1
)
SELECT agency, least(horizon // 300 * 5, 60)::INT AS horizon_minutes, count(*) AS predictions,
       avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       avg((abs(miss) <= 60)::INT) AS within_minute
FROM compared
WHERE horizon >= 0
GROUP BY ALL
