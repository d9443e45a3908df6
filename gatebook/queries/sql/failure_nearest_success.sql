SELECT f.server_name, f.file_name, f.file_offset, f.event_seq, f.login_name, f.event_ts,
       max(s.event_ts) FILTER (s.event_ts <= f.event_ts) AS previous_success_ts,
       first(s.host_name ORDER BY s.event_ts DESC, s.host_name) FILTER (s.event_ts <= f.event_ts)
           AS previous_host,
       min(s.event_ts) FILTER (s.event_ts > f.event_ts) AS next_success_ts
FROM folded_failed_logins f
LEFT JOIN (FROM folded_logins WHERE login_name <> '') s USING (server_name, login_name)
GROUP BY ALL
