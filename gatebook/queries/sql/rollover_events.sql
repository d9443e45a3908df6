-- Each event beside every feed whose rollover files hold it.
FROM distinct_events JOIN resume_points USING (server_name)
WHERE starts_with(file_name, file_root) AND ends_with(file_name, '.xel')
