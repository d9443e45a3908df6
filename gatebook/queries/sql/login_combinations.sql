-- Every login with the day and the reported values that staging groups it by.
SELECT server_name, file_name, file_offset, event_seq, event_ts,
       (server_name, event_ts::DATE, database_id, [
           lower(rtrim(reported, ' ')) FOR reported IN [
               client_hostname, client_app_name, username, nt_username, session_nt_username,
               is_dac, is_cached]]) AS combination
FROM shred_logins
