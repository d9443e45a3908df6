SELECT *, timestamp_utc = max(timestamp_utc) OVER (PARTITION BY server_name, feed) AS is_latest
FROM cursor_log
WHERE timestamp_utc >= '2024-01-02 06:00:00'
