WITH servers AS (
    SELECT server_name FROM raw_events UNION SELECT server_name FROM server_list
), points AS (
    SELECT server_name, timestamp_utc FROM raw_events
    UNION SELECT server_name, (SELECT min(timestamp_utc) FROM raw_events) FROM servers
    UNION SELECT server_name, (SELECT max(timestamp_utc) FROM raw_events) FROM servers
)
SELECT server_name,
       lag(timestamp_utc) OVER (PARTITION BY server_name ORDER BY timestamp_utc) AS gap_start,
       timestamp_utc AS gap_end, epoch(gap_end - gap_start) AS gap_seconds
FROM points
QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
