SELECT feed, server_name, file_name, file_offset, event_seq, timestamp_utc, event_data,
       CASE WHEN cursor_ts IS NULL THEN 'full'
            WHEN bool_or(file_name = cursor_file AND file_offset = cursor_offset)
                OVER (PARTITION BY server_name, feed) THEN 'resumed'
            ELSE 'fallback' END AS read_mode
FROM distinct_events JOIN resume_points USING (server_name) JOIN server_list USING (server_name)
WHERE platform = 'managed' AND file_name = active_file
QUALIFY read_mode <> 'resumed' OR file_offset > cursor_offset
