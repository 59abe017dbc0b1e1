-- uses: visit_facts
WITH scheduled AS (
    SELECT * FROM stop_times
    WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL AND arrival_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agency, start_date, trip_id, stop_sequence
                               ORDER BY arrival_time, stop_id) = 1
), gaps AS (
    SELECT agency, archive_date, trip_id, start_date, stop_sequence AS s1, delay AS d1,
           lead(stop_sequence) OVER run AS s2, lead(delay) OVER run AS d2
    FROM visit_facts
    WINDOW run AS (PARTITION BY agency, archive_date, trip_id ORDER BY stop_sequence)
)
SELECT agency, archive_date, trip_id, stop_sequence, stop_id,
       d1 + floor((d2 - d1) * (stop_sequence - s1) / (s2 - s1))::BIGINT AS estimated_delay,
       archive_date::TIMESTAMP + to_seconds(arrival_time + estimated_delay) AS estimated_time
FROM gaps JOIN scheduled USING (agency, start_date, trip_id)
WHERE stop_sequence > s1 AND stop_sequence < s2
