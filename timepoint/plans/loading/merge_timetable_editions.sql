-- uses: load_timetables
SELECT s.* FROM stop_times s ANTI JOIN load_timetables USING (agency, start_date)
UNION ALL
SELECT * FROM load_timetables
