SELECT s.server_name, lower(rtrim(s.name, ' ')) AS feed,
       min(regexp_extract(target_data, '<File name="([^"]*)"', 1)) AS active_file,
       active_file[:strpos(active_file, '__')] AS file_root
FROM capture_sessions s
JOIN capture_targets t ON t.server_name = s.server_name AND t.event_session_address = s.address
WHERE feed IN ('logins', 'failures')
  AND regexp_full_match(target_data, '(?s)<EventFileTarget.*<File name=".*</EventFileTarget>')
GROUP BY s.server_name, feed
