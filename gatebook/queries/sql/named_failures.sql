-- Every failure with a buffer destination as it would be stored, valid or not.
SELECT server_name, file_name, file_offset, event_seq, client_hostname AS host_name,
       client_app_name AS program_name, nt_username AS nt_user_name, login_name,
       session_nt_username AS original_login_name, client_address, database_name, event_ts,
       event_data,
       [host_name, program_name, database_name, nt_user_name, login_name, original_login_name]
           AS spelling,
       CASE WHEN event_ts IS NULL THEN 'bad_time'
            WHEN database_name IS NULL THEN 'unknown_database'
            WHEN list_count(spelling) < 6 OR client_address IS NULL THEN 'missing_value'
            WHEN list_max([length(name) FOR name IN spelling]) > 128 OR length(client_address) > 48
                THEN 'too_long'
       END AS reject_reason
FROM shred_failures
JOIN parse_failure_messages USING (server_name, file_name, file_offset, event_seq)
JOIN distinct_events USING (server_name, file_name, file_offset, event_seq)
LEFT JOIN db_catalog USING (server_name, database_id)
WHERE starts_with(lower(destination), 'buffer')
