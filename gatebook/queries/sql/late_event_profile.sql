WITH lateness AS (
    SELECT server_name,
           epoch(max(timestamp_utc) OVER (
               PARTITION BY server_name, file_name ORDER BY file_offset, event_seq
           ) - timestamp_utc) AS late_by
    FROM distinct_events
)
SELECT server_name, count(*) AS n_events, count(*) FILTER (late_by > 3) AS late_3s,
       count(*) FILTER (late_by > 900) AS late_15m, count(*) FILTER (late_by > 86400) AS late_1d,
       max(late_by) AS max_late_seconds
FROM lateness
GROUP BY ALL
