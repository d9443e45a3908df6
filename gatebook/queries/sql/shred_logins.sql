SELECT server_name, file_name, file_offset, event_seq, client_hostname, client_app_name, username,
       nt_username, session_nt_username, database_id, nodes['data/is_dac/value'] AS is_dac,
       nodes['data/is_cached/value'] AS is_cached, event_ts
FROM parsed_events
WHERE event_name = 'login'
