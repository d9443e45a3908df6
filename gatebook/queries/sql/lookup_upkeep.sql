SELECT unnest(['login', 'time']) AS lookup_kind, source,
       lower(rtrim(login_name, ' ')) AS login_key, lower(rtrim(program_name, ' ')) AS program_key,
       server_name, host_name, program_name, database_name, login_name, registered_at, last_seen
FROM (
    SELECT 'connections' AS source, *, first_seen AS registered_at FROM process_logins
    UNION ALL BY NAME
    SELECT 'failures' AS source, *, event_ts AS registered_at FROM process_failures
)
