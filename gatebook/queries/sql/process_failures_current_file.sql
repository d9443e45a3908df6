SELECT *, false AS is_new
FROM stored_failures
WHERE server_name IN (SELECT server_name FROM server_list WHERE platform = 'managed')
UNION ALL
SELECT *, true
FROM failed_login_log
SEMI JOIN (FROM scan_current_file WHERE feed = 'failures')
    USING (server_name, file_name, file_offset, event_seq)
ANTI JOIN stored_failures USING (server_name, file_name, file_offset, event_seq)
