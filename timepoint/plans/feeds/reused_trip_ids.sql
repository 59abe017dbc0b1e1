-- uses: judged_entities
WITH present AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY agency, archive_date, trip_id
                                               ORDER BY snapshot_no) AS island
    FROM judged_entities WHERE verdict IN ('accepted', 'after_gap')
), stretches AS (
    SELECT agency, archive_date, trip_id, island,
           min(snapshot_no) AS first_snapshot, max(snapshot_no) AS last_snapshot,
           arg_min(polled_at, snapshot_no) AS came_at, arg_max(polled_at, snapshot_no) AS left_at
    FROM present GROUP BY ALL
)
SELECT agency, archive_date, trip_id, (row_number() OVER trip)::INT AS stretch_no,
       first_snapshot, last_snapshot,
       date_diff('second', lag(left_at) OVER trip, came_at) AS absent_seconds
FROM stretches
WINDOW trip AS (PARTITION BY agency, archive_date, trip_id ORDER BY first_snapshot)
QUALIFY count(*) OVER (PARTITION BY agency, archive_date, trip_id) > 1
