-- uses: visit_facts
WITH rides AS (
    SELECT agency, o.stop_id AS o_id, d.stop_id AS d_id,
           date_diff('second', o.actual_arrival_time, d.actual_arrival_time) AS taken,
           date_diff('second', o.arrival_time, d.arrival_time) AS scheduled
    FROM visit_facts o JOIN visit_facts d USING (agency, archive_date, trip_id)
    WHERE o.stop_sequence < d.stop_sequence AND o.stop_id <> d.stop_id
)
SELECT agency, o_id, d_id, count(*) AS journeys, avg(scheduled) AS mean_scheduled,
       quantile_disc(taken, 0.5) AS p50_seconds, quantile_disc(taken, 0.95) AS p95_seconds,
       p95_seconds - p50_seconds AS buffer_seconds
FROM rides
WHERE taken >= 0
GROUP BY agency, o_id, d_id
