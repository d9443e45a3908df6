SELECT server_name, s.file_name, s.file_offset, s.event_seq, host_name, login_name, s.event_ts,
       count(*) AS n_failures, min(f.event_ts) AS first_failure_ts, max(f.event_ts) AS last_failure_ts
FROM folded_logins s JOIN folded_failed_logins f USING (server_name, host_name, login_name)
WHERE f.event_ts < s.event_ts AND f.event_ts >= s.event_ts - INTERVAL 15 MINUTE
GROUP BY ALL
HAVING n_failures >= 5
