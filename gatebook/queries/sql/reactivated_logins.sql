WITH previous AS (
    SELECT login_name, max(last_seen) AS previous_seen
    FROM folded_connections
    WHERE login_name <> ''
    GROUP BY ALL
)
SELECT login_name, previous_seen, event_ts AS returned_at, server_name, host_name,
       floor(epoch(event_ts - previous_seen) / 86400)::INT AS idle_days
FROM previous JOIN folded_logins USING (login_name)
WHERE event_ts > previous_seen
QUALIFY idle_days >= 90 AND row_number() OVER (
    PARTITION BY login_name ORDER BY event_ts, server_name, file_name, file_offset, event_seq) = 1
