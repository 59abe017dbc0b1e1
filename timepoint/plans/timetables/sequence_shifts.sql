-- uses: edition_pairs
WITH positions AS (
    SELECT agency, start_date, trip_id, stop_id, min(stop_sequence) AS sequence
    FROM stop_times GROUP BY ALL
)
SELECT p.agency, p.start_date, n.trip_id, n.stop_id, p.previous_start_date,
       o.sequence AS old_sequence, n.sequence AS new_sequence
FROM edition_pairs p
JOIN positions n ON n.agency = p.agency AND n.start_date = p.start_date
JOIN positions o ON o.agency = p.agency AND o.start_date = p.previous_start_date
                AND o.trip_id = n.trip_id AND o.stop_id = n.stop_id
WHERE o.sequence <> n.sequence
