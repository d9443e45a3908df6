SELECT *, false AS is_new FROM stored_failures
UNION ALL
SELECT *, true
FROM failed_login_log
SEMI JOIN (FROM scan_from_cursor WHERE feed = 'failures')
    USING (server_name, file_name, file_offset, event_seq)
ANTI JOIN stored_failures USING (server_name, file_name, file_offset, event_seq)
