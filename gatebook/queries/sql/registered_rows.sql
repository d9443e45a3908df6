-- The rows of both result tables with the time at which each was registered.
SELECT 'connections' AS source, server_name, host_name, program_name, database_name, login_name,
       first_seen AS registered_at
FROM stored_connections
UNION ALL
SELECT 'failures', server_name, host_name, program_name, database_name, login_name, event_ts
FROM stored_failures
