-- uses: visit_facts
SELECT v.*, t.route_id, t.direction_id, t.block_id
FROM visit_facts v
LEFT JOIN (
    SELECT * FROM trips
    QUALIFY row_number() OVER (
        PARTITION BY agency, start_date, trip_id
        ORDER BY route_id NULLS LAST, direction_id NULLS LAST, block_id NULLS LAST) = 1
) t USING (agency, start_date, trip_id)
