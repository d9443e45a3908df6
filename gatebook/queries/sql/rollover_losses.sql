SELECT server_name, feed, file_name, count(*) AS n_events, min(timestamp_utc) AS first_ts,
       max(timestamp_utc) AS last_ts
FROM scan_from_cursor
ANTI JOIN scan_current_file USING (feed, server_name, file_name, file_offset, event_seq)
WHERE server_name IN (SELECT server_name FROM server_list WHERE platform = 'managed')
GROUP BY ALL
