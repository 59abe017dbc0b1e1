-- uses: edition_pairs
WITH sides AS (
    SELECT p.*, s.trip_id, s.start_date = p.start_date AS newer,
           count(DISTINCT s.start_date) OVER (
               PARTITION BY p.agency, p.start_date, trip_id, stop_sequence, stop_id) AS with_stop,
           count(DISTINCT s.start_date) OVER (
               PARTITION BY p.agency, p.start_date, trip_id, stop_sequence, stop_id,
                            arrival_time, departure_time) AS with_times
    FROM edition_pairs p
    JOIN stop_times s ON s.agency = p.agency AND s.start_date IN (p.start_date, p.previous_start_date)
    WHERE s.trip_id IS NOT NULL
)
SELECT agency, start_date, trip_id, previous_start_date,
       CASE WHEN bool_and(newer) THEN 'added'
            WHEN NOT bool_or(newer) THEN 'removed'
            WHEN min(with_stop) = 1 THEN 'rerouted'
            WHEN min(with_times) = 1 THEN 'retimed' END AS change_kind
FROM sides
GROUP BY agency, start_date, trip_id, previous_start_date
HAVING change_kind IS NOT NULL
