-- uses: snapshot_files
WITH fresh AS (
    SELECT agency, feed, archive_date, polled_at, row_number() OVER polls AS poll_no
    FROM snapshot_files
    WHERE readable
    WINDOW polls AS (PARTITION BY agency, feed, archive_date ORDER BY polled_at, file_path)
    QUALIFY file_text IS DISTINCT FROM lag(file_text) OVER polls
)
SELECT agency, feed, archive_date, polled_at AS started_at, lead(polled_at) OVER polls AS ended_at,
       date_diff('second', started_at, ended_at) AS outage_seconds,
       lead(poll_no) OVER polls - poll_no - 1 AS frozen_files
FROM fresh
WINDOW polls AS (PARTITION BY agency, feed, archive_date ORDER BY poll_no)
QUALIFY outage_seconds > 900
