WITH all_rows AS (
    SELECT 'stored_connections' AS table_name, server_name FROM stored_connections
    UNION ALL SELECT 'stored_failures', server_name FROM stored_failures
    UNION ALL SELECT 'cursor_log', server_name FROM cursor_log
), judged AS (
    SELECT *, table_name <> 'cursor_log' AND platform IS NOT DISTINCT FROM 'on_premises' AS moves
    FROM all_rows LEFT JOIN server_list USING (server_name)
)
SELECT table_name, server_name,
       count(*) FILTER (NOT moves) AS live_rows, count(*) FILTER (moves) AS archived_rows
FROM judged
GROUP BY ALL
