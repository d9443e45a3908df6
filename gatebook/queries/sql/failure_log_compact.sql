SELECT *, count(*) OVER same_event AS copies
FROM stored_failures
WINDOW same_event AS (PARTITION BY server_name, file_name, file_offset, event_seq)
QUALIFY row_number() OVER (
    same_event ORDER BY host_name, program_name, nt_user_name, login_name, original_login_name,
                        client_address, database_name, event_ts, event_data NULLS LAST) = 1
