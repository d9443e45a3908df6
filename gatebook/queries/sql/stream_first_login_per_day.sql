SELECT * EXCLUDE (file_name, file_offset, event_seq, event_ts), min(event_ts) AS first_login
FROM folded_logins
GROUP BY ALL
