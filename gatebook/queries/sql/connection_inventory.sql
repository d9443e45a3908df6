SELECT server_name, host_name, program_name, database_name, nt_user_name, login_name,
       original_login_name, is_dac, event_ts AS first_seen,
       first(event_ts) OVER (PARTITION BY id ORDER BY event_date DESC, event_ts) AS last_seen,
       rule_fingerprint AS fingerprint
FROM keyed_logins
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_ts, spelling) = 1
