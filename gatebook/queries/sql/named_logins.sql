-- Every login with the names under which it would be stored, valid or not.
SELECT server_name, file_name, file_offset, event_seq, client_hostname AS host_name,
       CASE WHEN starts_with(lower(client_app_name), 'databasemail - ') THEN 'DatabaseMail'
            WHEN starts_with(lower(session_nt_username), 'corp\svc_bus') THEN 'service-bus'
            ELSE client_app_name END AS program_name,
       database_name, nt_username AS nt_user_name, coalesce(username, '') AS login_name,
       session_nt_username AS original_login_name,
       lower(rtrim(is_dac, ' ')) IS NOT DISTINCT FROM 'true' AS is_dac,
       event_ts, event_ts::DATE AS event_date,
       lower(rtrim(is_cached, ' ')) IS NOT DISTINCT FROM 'true' AS is_pooled,
       [host_name, program_name, database_name, nt_user_name, login_name, original_login_name]
           AS spelling,
       CASE WHEN event_ts IS NULL THEN 'bad_time'
            WHEN database_name IS NULL THEN 'unknown_database'
            WHEN list_count(spelling) < 6 THEN 'missing_value'
            WHEN list_max([length(name) FOR name IN spelling]) > 128 THEN 'too_long'
       END AS reject_reason
FROM shred_logins LEFT JOIN db_catalog USING (server_name, database_id)
