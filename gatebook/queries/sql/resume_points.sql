-- Each active trace file with the newest cursor of its feed, if there is one.
SELECT active_trace_files.*, timestamp_utc AS cursor_ts, file_name AS cursor_file,
       file_offset AS cursor_offset
FROM active_trace_files LEFT JOIN cursor_log USING (server_name, feed)
QUALIFY row_number() OVER (PARTITION BY server_name, feed ORDER BY timestamp_utc DESC) = 1
