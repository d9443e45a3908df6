WITH reached AS (
    SELECT server_name, arg_max((file_name, file_offset), timestamp_utc) AS cursor_position
    FROM cursor_log
    WHERE feed = 'failures'
    GROUP BY ALL
)
SELECT server_name, file_name, file_offset, event_seq, event_ts, login_name, client_address
FROM failed_login_log
JOIN reached USING (server_name)
ANTI JOIN stored_failures USING (server_name, file_name, file_offset, event_seq)
WHERE (file_name, file_offset) <= cursor_position
