WITH marks AS (
    SELECT server_name, feed, timestamp_utc, file_name, file_offset
    FROM scan_from_cursor
    QUALIFY row_number() OVER (
        PARTITION BY server_name, feed ORDER BY timestamp_utc DESC, file_name DESC, file_offset DESC
    ) = 1
)
SELECT *, false AS is_new FROM cursor_log
UNION ALL
SELECT *, true FROM marks ANTI JOIN cursor_log USING (server_name, feed, timestamp_utc)
