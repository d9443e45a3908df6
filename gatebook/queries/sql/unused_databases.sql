WITH uses AS (
    SELECT server_name, database_name, last_seen AS used_at FROM folded_connections
    UNION ALL
    SELECT server_name, database_name, event_ts FROM folded_logins
)
SELECT d.*, max(used_at) AS last_used, (DATE '2024-01-31' - last_used::DATE)::INT AS idle_days
FROM db_catalog d
LEFT JOIN uses u
    ON u.server_name = d.server_name AND u.database_name = lower(rtrim(d.database_name, ' '))
WHERE database_id > 4
GROUP BY d.server_name, d.database_id, d.database_name
HAVING last_used IS NULL OR last_used < '2023-11-02'
