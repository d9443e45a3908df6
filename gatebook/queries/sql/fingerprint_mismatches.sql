SELECT l.server_name, file_name, file_offset, event_seq, c.fingerprint AS stored_fingerprint,
       l.rule_fingerprint AS fingerprint, count(*) AS stored_rows, l.host_name, l.login_name, event_ts
FROM keyed_logins l
SEMI JOIN first_login_per_day USING (server_name, file_name, file_offset, event_seq)
JOIN keyed_connections c USING (id)
WHERE c.first_seen <= event_ts AND c.fingerprint <> l.rule_fingerprint
GROUP BY ALL
