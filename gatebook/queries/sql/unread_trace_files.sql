WITH attempts AS (
    SELECT 'logins' AS feed, * FROM clean_logins
    UNION ALL BY NAME
    SELECT 'failures' AS feed, * FROM failed_login_log
)
SELECT server_name, feed, file_name, count(*) AS n_events, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, active_file IS NOT NULL AS feed_is_active
FROM attempts
ANTI JOIN rollover_events USING (server_name, feed, file_name)
LEFT JOIN active_trace_files USING (server_name, feed)
GROUP BY ALL
