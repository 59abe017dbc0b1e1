-- Every non-empty line below a header, as a list of values beside the header's names.
WITH files AS (
    SELECT file_path,
           split_part(file_path, '/', -3) AS agency,
           split_part(file_path, '/', -2) AS folder,
           split_part(file_path, '/', -1) AS file_name,
           string_split(regexp_replace(file_text, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM timetable_files
    WHERE regexp_matches(file_path, '/gtfs/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$')
), lines AS (
    SELECT * EXCLUDE (lines),
           generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
), records AS (
    SELECT *,
           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
)
SELECT r.file_name, r.agency, TRY_CAST(r.folder AS DATE) AS start_date, h.fields AS header, r.fields
FROM records r
JOIN records h ON h.file_path = r.file_path AND h.line_no = 1
WHERE r.line_no > 1 AND r.line <> '' AND TRY_CAST(r.folder AS DATE) IS NOT NULL
