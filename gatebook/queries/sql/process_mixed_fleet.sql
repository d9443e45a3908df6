SELECT source, server_name, file_name, file_offset, event_seq, host_name, program_name,
       database_name, nt_user_name, login_name, original_login_name, is_dac, first_seen, last_seen,
       fingerprint, client_address, event_ts, event_data, is_new
FROM (
    SELECT 'connections' AS source, *,
           NOT EXISTS (FROM keyed_connections k WHERE k.id = i.id) AS is_new
    FROM inventory_after_run i
    WHERE files = 'by platform'
    UNION ALL BY NAME
    SELECT 'failures' AS source, *, false AS is_new FROM stored_failures
    UNION ALL BY NAME
    SELECT 'failures' AS source, *, true AS is_new
    FROM failed_login_log
    SEMI JOIN (FROM scan_by_platform WHERE feed = 'failures')
        USING (server_name, file_name, file_offset, event_seq)
    ANTI JOIN stored_failures USING (server_name, file_name, file_offset, event_seq)
)
