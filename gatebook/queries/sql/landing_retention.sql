WITH advanced AS (
    SELECT server_name, feed, arg_max(file_name, timestamp_utc) AS cursor_file
    FROM cursor_advance
    GROUP BY ALL
), judged AS (
    SELECT server_name, file_name,
           bool_and(NOT kept AND coalesce(file_name < cursor_file, false)) AS expires
    FROM retain_rollover_files LEFT JOIN advanced USING (server_name, feed)
    GROUP BY ALL
)
SELECT server_name, file_name,
       CASE WHEN expires THEN 'expired' WHEN NOT expires THEN 'kept' ELSE 'untracked' END AS outcome,
       landed_rows, if(expires, 0, landed_rows) AS remaining_rows
FROM (SELECT server_name, file_name, count(*) AS landed_rows FROM raw_events GROUP BY ALL)
LEFT JOIN judged USING (server_name, file_name)
