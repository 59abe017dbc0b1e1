-- uses: visit_facts
WITH quartiles AS (
    SELECT agency, stop_id, quantile_disc(delay, 0.25) AS q1, quantile_disc(delay, 0.75) AS q3
    FROM visit_facts GROUP BY ALL HAVING count(*) >= 20
)
SELECT agency, archive_date, trip_id, stop_sequence, stop_id, delay,
       q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM visit_facts JOIN quartiles USING (agency, stop_id)
WHERE delay NOT BETWEEN low_fence AND high_fence
