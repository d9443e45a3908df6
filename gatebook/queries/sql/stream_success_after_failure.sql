SELECT server_name, s.file_name, s.file_offset, s.event_seq, s.event_ts AS success_ts,
       f.file_name AS failure_file_name, f.file_offset AS failure_file_offset,
       f.event_seq AS failure_event_seq, f.event_ts AS failure_ts, host_name, login_name
FROM folded_logins s JOIN folded_failed_logins f USING (server_name, host_name, login_name)
WHERE f.event_ts < s.event_ts AND f.event_ts >= s.event_ts - INTERVAL 2 MINUTE
