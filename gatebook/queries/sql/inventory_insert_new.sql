SELECT server_name, host_name, program_name, database_name, nt_user_name, login_name,
       original_login_name, is_dac, event_ts AS first_seen, event_ts AS last_seen,
       rule_fingerprint AS fingerprint
FROM keyed_logins
SEMI JOIN first_login_per_day USING (server_name, file_name, file_offset, event_seq)
ANTI JOIN keyed_connections USING (id)
